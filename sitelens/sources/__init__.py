"""Declared schemas, readers for the raw exports, and the stored daily tables."""

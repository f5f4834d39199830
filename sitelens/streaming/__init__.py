"""Structured Streaming jobs that keep the tables current as rows arrive."""

"""Preparation of text corpora for language-model training: quality rules,
de-duplication, decontamination, language, secrets, licences and tokens."""

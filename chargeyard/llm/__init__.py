"""Corpus preparation for language-model training: counting, scoring, mixing, deduplication and storage."""

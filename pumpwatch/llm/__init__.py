"""Corpus preparation for language-model training: extraction, filtering, dedup, mixing, tokens."""

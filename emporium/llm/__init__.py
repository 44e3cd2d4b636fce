"""Preparation of language-model training data: deduplication, quality, scoring, mixing, tokenising."""

"""Preparing text corpora for language-model training: dedup, mixing, tokenizing, scanning."""

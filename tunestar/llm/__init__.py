"""Operators for preparing text corpora: language, duplicates, leaks, secrets, scores, tokens."""

"""Operators and queries for preparing text corpora as language-model training data."""

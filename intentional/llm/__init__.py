"""Operators for preparing language-model training text: scoring, filtering, deduplication, mixing."""

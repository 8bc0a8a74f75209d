"""Operators that prepare text for language-model training: filtering, deduplication, scoring and packing."""

"""Operators that prepare text for language-model training: cleaning, deduplication, screening and mixing of document tables."""

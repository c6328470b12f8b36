"""Operators that clean, deduplicate, screen and encode text corpora for language-model training."""

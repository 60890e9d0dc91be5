"""Operators for preparing language-model training data: search, cleaning, tokenising and packing."""

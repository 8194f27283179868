"""Preparing text for language-model training: cleaning, duplicates, contamination, tokens and packing."""

"""Preparation of training data for language models: cleaning, deduplication, search, mixing and tokens."""

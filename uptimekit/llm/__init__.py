"""Preparation of text corpora: cleaning, de-duplication, leak checks and packing."""

"""Preparation of text corpora for model training: filters, de-duplication, search, mixing and packing."""

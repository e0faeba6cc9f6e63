"""Preparation of text corpora for training language models: filters, de-duplication, search, mixing, archives."""

"""Preparing text corpora for model training: filters, duplicate removal, search, archives, packing."""

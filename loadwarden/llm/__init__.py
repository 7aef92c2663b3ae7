"""Preparing text corpora for language-model training: quality, duplicates, privacy, licences, mixing and packing."""

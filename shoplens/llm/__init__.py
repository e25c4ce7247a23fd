"""Preparation of text corpora for language-model training: deduplication, scans, mixing and output."""

"""Preparing text collections for language-model training: filters, deduplication, scans, mixing, packing."""

"""Preparing a text corpus for training language models: deduplication, filters, packing."""

"""Preparing text corpora for language-model training: scoring, filtering, de-duplication, tokenizing, packing."""

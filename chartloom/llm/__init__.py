"""Prepare text corpora for language model training: filtering, deduplication, formatting and packing."""

"""Operators for preparing text corpora: mixing, deduplication, packing, counting and scoring."""

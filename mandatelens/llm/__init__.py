"""Preparing text corpora for language-model training: tokenizing, scoring,
deduplicating, formatting, packing and sharding documents on Spark."""

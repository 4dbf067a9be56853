"""Preparation of text corpora for language-model training: cleaning, deduplication, search,
tokenizing, packing and sharding of document tables, as Spark jobs."""

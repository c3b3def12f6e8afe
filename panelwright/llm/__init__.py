"""Prepare text corpora for training language models: filter, deduplicate, tokenize and store.

Nothing else in the library depends on this package. Its operators select only the columns they
need, so extra input columns never cause name collisions.
"""

"""Preparing text corpora for training language models: cleaning, deduplicating, packing, searching.

The rest of the library does not depend on this package. Its tasks run its own NumPy code, so
executors must be able to import ``tallymill``.
"""

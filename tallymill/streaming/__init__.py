"""Streaming jobs that incrementally update stored tables from batches of incoming files."""

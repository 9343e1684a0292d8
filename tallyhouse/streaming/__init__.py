"""Streaming jobs that update tables from incoming files, with exactly-once semantics and without dropping late data."""

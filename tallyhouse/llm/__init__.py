"""Operators that prepare text for training language models: scoring, filtering, deduplication and encoding."""

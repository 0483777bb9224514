"""Structured Streaming jobs over the collection's change feed."""

"""Structured Streaming pipelines: decoding, de-duplicating and publishing snapshot messages."""

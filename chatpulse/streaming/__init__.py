"""Structured Streaming jobs with replay-safe outputs: scoring, indexing, chat."""

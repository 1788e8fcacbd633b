"""Structured Streaming jobs that keep an index and its metrics up to date."""

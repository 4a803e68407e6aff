"""Structured Streaming jobs: keyed upserts and incrementally maintained views."""

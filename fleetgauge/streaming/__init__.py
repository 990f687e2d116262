"""Structured Streaming jobs: continuous loads and incrementally maintained tables."""

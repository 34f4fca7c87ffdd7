"""Structured Streaming jobs: the continuous feed merge and subscription alerts."""

"""Structured Streaming jobs that keep seller and integrity figures current."""

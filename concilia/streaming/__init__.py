"""Structured Streaming jobs over the feed as it is published."""

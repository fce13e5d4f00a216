"""Structured Streaming jobs over the page edit feed."""

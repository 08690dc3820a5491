"""Structured Streaming jobs over the live posting feed."""

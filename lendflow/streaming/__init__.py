"""Structured Streaming jobs over the application topic."""

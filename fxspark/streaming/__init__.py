"""Structured Streaming jobs over landed polls."""

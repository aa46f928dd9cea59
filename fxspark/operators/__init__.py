"""Operators over landed polls and the stored tables."""

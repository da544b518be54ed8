"""Structured Streaming jobs over landing trajectory lines."""

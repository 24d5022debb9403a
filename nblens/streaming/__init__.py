"""Structured Streaming jobs over notebook files landing in a folder."""

"""Structured Streaming jobs over arrival extracts landing in a folder."""

"""Structured Streaming jobs over a landing folder of capture files."""

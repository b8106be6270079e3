"""Structured Streaming jobs over arriving snapshot rows and saved API pages."""

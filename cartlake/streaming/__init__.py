"""Structured Streaming jobs over arriving order rows, line rows and line files."""

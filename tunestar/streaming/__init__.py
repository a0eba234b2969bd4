"""Structured Streaming jobs over delivered log files."""

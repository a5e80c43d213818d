"""Structured Streaming jobs that recover from restarts and write every row exactly once."""

"""Structured Streaming jobs that incrementally update stored tables as files and feed records arrive."""

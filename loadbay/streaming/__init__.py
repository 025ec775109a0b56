"""Structured Streaming jobs that incrementally update documents and tables as exports arrive."""

"""Structured Streaming jobs that incrementally update tables as transactions arrive."""

"""Structured Streaming jobs that incrementally update tables as files, crawls, requests and questions arrive."""

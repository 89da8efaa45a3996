"""Structured Streaming jobs for incoming postings."""

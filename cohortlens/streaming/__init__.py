"""Continuous ingestion of call files with Structured Streaming."""

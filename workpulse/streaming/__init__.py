"""Structured Streaming jobs: checked ingestion and continuously updated reports."""

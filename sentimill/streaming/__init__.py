"""Structured Streaming jobs: feed ingestion and the incremental learning loop."""

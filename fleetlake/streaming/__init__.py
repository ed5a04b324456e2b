"""Structured Streaming jobs: feed ingestion and stateful stream operators."""

"""Structured Streaming jobs: standings kept current and incremental ingest."""

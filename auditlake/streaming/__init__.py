"""Structured Streaming jobs: exactly-once request answering, bronze ingest and monitors."""

"""Structured Streaming ingest of topic logs into snapshot tables."""

"""Structured Streaming jobs: ingest, the relay topic, frame dedupe and live aggregates."""

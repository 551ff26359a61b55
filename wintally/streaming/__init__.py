"""Structured Streaming jobs: statistics stream, storage stream, ingest, replay."""

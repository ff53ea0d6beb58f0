"""Structured Streaming jobs: ingest, learning, serving and vote consumers."""

"""Structured Streaming jobs: continuous ingestion and continuously maintained facts."""

"""Structured Streaming: continuous ingestion and continuously maintained marts."""

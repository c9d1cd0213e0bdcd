"""Structured Streaming jobs for ingestion and aggregation."""

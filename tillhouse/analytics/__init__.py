"""Metrics and reports over the silver and gold models."""

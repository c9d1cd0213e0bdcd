"""Declarative data quality tests, quality gates, audits and profiling."""

"""Data ingestion: checkpointed extracts, campaign files and seed files."""

"""Batch jobs for feed ingestion, fact table refreshes, reporting and data exchange."""

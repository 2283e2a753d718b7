"""Readers and ingest jobs."""

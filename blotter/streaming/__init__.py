"""Structured Streaming versions of ingest, dedupe, running totals and the revision upsert."""

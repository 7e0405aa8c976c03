"""Incremental jobs over arriving files: ingestion, upserts, running totals and scoring."""

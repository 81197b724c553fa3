"""Structured Streaming jobs: export ingestion, month totals, late lines and correction merges."""

"""Structured Streaming jobs: ingest, running audits, live marts and fetch health."""

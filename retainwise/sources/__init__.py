"""Readers and writers: typed tables, headed CSV datasets, landing-line ingest, CSV export."""

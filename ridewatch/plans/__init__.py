"""Whole jobs (ingest, reports, report files) and per-table query entry points."""

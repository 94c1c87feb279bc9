"""Readers for trip tables, raw line tables and raw text folders."""

"""Readers and writers: Parquet tables, CSV exports, text ledgers and keyword files."""

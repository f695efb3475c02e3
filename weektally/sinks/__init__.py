"""Sinks for writing CSV exports and Parquet tables, and for uploading completed files."""

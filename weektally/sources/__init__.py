"""Readers for Parquet folders, catalog tables, SQL warehouses and CSV exports."""

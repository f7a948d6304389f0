"""Batch table readers for the report tables stored as Parquet."""

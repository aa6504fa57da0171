"""Readers and writers for Parquet tables, CSV extracts, persisted state and published results."""

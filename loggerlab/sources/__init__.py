"""Readers and writers: stored Parquet tables, yearly CSV files, uploads."""

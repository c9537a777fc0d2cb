"""Readers and writers for Parquet tables, CSV exports, text files and versioned directories."""

"""Readers and writers for text folders, Parquet tables and intermediate results."""

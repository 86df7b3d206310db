"""Readers and writers for Parquet tables, reference CSVs, gzip archives, the staging folder and job outputs."""

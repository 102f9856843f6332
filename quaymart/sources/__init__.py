"""Readers and writers for source tables, delimited files, log files and Parquet tables."""

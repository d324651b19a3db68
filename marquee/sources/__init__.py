"""Readers and writers: Parquet tables, CSV interchange and the web service."""

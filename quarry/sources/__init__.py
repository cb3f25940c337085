"""Readers for landed files: Parquet globs, external tables, delimited text and JSON payloads."""

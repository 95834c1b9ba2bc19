"""Readers and writers: parquet tables, CSV hand-off files and export lines."""

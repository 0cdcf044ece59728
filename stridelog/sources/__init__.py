"""Readers and writers: parquet tables, snapshot CSV files, landed feed JSON."""

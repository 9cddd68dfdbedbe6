"""Readers and writers for input tables, CSV and text files, and the Parquet table store."""

"""Parquet tables and shared scratch space on any file system that Spark supports."""

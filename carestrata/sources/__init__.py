"""Data sources and sinks: landing folders, Parquet extracts, catalog tables and scratch storage."""

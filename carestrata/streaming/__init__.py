"""Structured Streaming: ingestion of landed files into bronze, and incremental updates of downstream tables."""

"""Parse WARC records and resolve revisit records to their original responses."""

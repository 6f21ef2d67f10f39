"""Data quality audits for raw feeds, data loss during cleaning and consistency across silver tables."""

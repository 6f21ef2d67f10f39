SELECT * EXCLUDE (rescued_data, source_code, is_rescued) FROM bronze_provider

SELECT prvdr_num, source_code, 'bronze.provider' AS source_data, max(load_timestamp) OVER () AS load_timestamp
FROM raw_provider

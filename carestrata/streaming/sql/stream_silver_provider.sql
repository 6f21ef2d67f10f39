SELECT * EXCLUDE (rescued_data, source_code, source_data, load_timestamp, delivered, tie_order, place),
       source_data AS source_file, load_timestamp AS loaded_at,
       count(*) OVER (PARTITION BY provider_bk_hash) AS rows_seen
FROM clean_provider QUALIFY place = 1

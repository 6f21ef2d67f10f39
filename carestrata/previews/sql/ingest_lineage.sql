SELECT file_name AS source_data, feed AS source_code, arrived_at AS load_timestamp, count(*) AS raw_rows
FROM loaded_rows WHERE feed = 'provider' GROUP BY ALL

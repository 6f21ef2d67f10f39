SELECT measure_name, condition_code, condition_name, count(*) AS raw_rows,
       min(load_timestamp) AS first_loaded, max(load_timestamp) AS last_loaded
FROM clean_readmission WHERE measure_name IS NOT NULL GROUP BY ALL

SELECT silver_readmission.* EXCLUDE (source_code, source_data), source_file, loaded_at, inserted_batch, winning_batch
FROM silver_readmission JOIN (
    SELECT readmission_bk_hash, source_data AS source_file, load_timestamp AS loaded_at,
           CASE WHEN load_timestamp < TIMESTAMPTZ '2020-01-01 00:00:00+00' THEN 1
                WHEN load_timestamp >= TIMESTAMPTZ '2023-01-01 00:00:00+00' THEN 2 ELSE 3 END AS winning_batch,
           min(winning_batch) OVER (PARTITION BY readmission_bk_hash) AS inserted_batch
    FROM clean_readmission QUALIFY place = 1
) USING (readmission_bk_hash)

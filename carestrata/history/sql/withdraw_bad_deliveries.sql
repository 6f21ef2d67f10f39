SELECT readmission_bk_hash, earlier.facility_id,
       CASE WHEN later.place IS NULL THEN 'removed' WHEN later.place = 1 THEN 'kept' ELSE 'restored' END AS outcome,
       earlier.source_data AS file_before, earlier.excess_readmission_ratio AS ratio_before,
       earlier.number_of_readmissions AS readmissions_before,
       later.source_data AS file_after, later.excess_readmission_ratio AS ratio_after,
       later.number_of_readmissions AS readmissions_after
FROM (SELECT * FROM clean_readmission WHERE place = 1) earlier LEFT JOIN (
    SELECT * FROM clean_readmission
    WHERE source_data NOT IN (
        SELECT source_data FROM raw_readmission
        WHERE load_timestamp >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AND load_timestamp < TIMESTAMPTZ '2023-04-01 00:00:00+00'
    )
    QUALIFY place = min(place) OVER (PARTITION BY readmission_bk_hash)
) later USING (readmission_bk_hash)

SELECT medicare_bk_hash, past.performance_year, past.geography_name, past.beneficiary_age_level,
       past.source_data AS source_file, past.load_timestamp AS loaded_at,
       past.acute_readmission_pct AS rate_then, past.standardized_medicare_payment_per_capita AS payment_then,
       today.acute_readmission_pct AS rate_now, today.standardized_medicare_payment_per_capita AS payment_now,
       rate_then IS DISTINCT FROM rate_now OR payment_then IS DISTINCT FROM payment_now AS is_restated
FROM (
    SELECT * FROM clean_medicare WHERE load_timestamp < TIMESTAMPTZ '2022-01-01 00:00:00+00'
    QUALIFY place = min(place) OVER (PARTITION BY medicare_bk_hash)
) past JOIN silver_medicare today USING (medicare_bk_hash)

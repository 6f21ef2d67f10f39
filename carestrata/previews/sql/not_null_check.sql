SELECT 'readmission' AS feed, * FROM (
    SELECT count(*) - count(COLUMNS('(.*_hash|facility_id|condition_code|.*_date)')) AS '\1' FROM silver_readmission
) UNPIVOT (null_rows FOR column_name IN (*))
UNION ALL
SELECT 'provider', * FROM (
    SELECT count(*) - count(COLUMNS('(.*_hash|provider_number)')) AS '\1' FROM silver_provider
) UNPIVOT (null_rows FOR column_name IN (*))
UNION ALL
SELECT 'medicare', * FROM (
    SELECT count(*) - count(COLUMNS('(.*_hash|.*_year|geography_name|.*_age_level)')) AS '\1' FROM silver_medicare
) UNPIVOT (null_rows FOR column_name IN (*))

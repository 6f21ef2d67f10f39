SELECT 'readmission' AS feed, readmission_bk_hash AS bk_hash,
       count(DISTINCT (facility_id, measure_name, start_date, end_date)) AS identity_count, count(*) AS raw_rows,
       bool_or(facility_id IS NULL OR condition_code IS NULL OR start_date IS NULL OR end_date IS NULL) AS has_null_key
FROM clean_readmission GROUP BY bk_hash HAVING identity_count > 1
UNION ALL
SELECT 'medicare', medicare_bk_hash,
       count(DISTINCT (performance_year, geography_name, beneficiary_age_level, geography_code)) AS identity_count,
       count(*), bool_or(performance_year IS NULL OR geography_name IS NULL OR beneficiary_age_level IS NULL)
FROM clean_medicare GROUP BY medicare_bk_hash HAVING identity_count > 1

SELECT state_code, performance_year, beneficiary_age_level, count(*) FILTER (level = 'county') AS county_rows,
       count(*) FILTER (level = 'county' AND acute_readmission_count IS NULL) AS suppressed_counties,
       coalesce(sum(ffs_beneficiaries_count) FILTER (level = 'county'), 0)::BIGINT AS county_beneficiaries,
       any_value(ffs_beneficiaries_count) FILTER (level = 'state') AS state_beneficiaries,
       state_beneficiaries - county_beneficiaries AS beneficiary_gap,
       coalesce(sum(acute_readmission_count) FILTER (level = 'county'), 0)::BIGINT AS county_readmissions,
       any_value(acute_readmission_count) FILTER (level = 'state') AS state_readmissions,
       state_readmissions - county_readmissions AS readmission_gap
FROM (SELECT *, lower(geography_level) AS level FROM silver_medicare)
WHERE level IN ('state', 'county')
  AND COLUMNS(['geography_name', 'state_code', 'performance_year', 'beneficiary_age_level']) IS NOT NULL
GROUP BY state_code, performance_year, beneficiary_age_level

-- One row of finite figures per county code and year.
SELECT *, CASE WHEN dual_eligible_pct < 0.15::DOUBLE THEN 'low' WHEN dual_eligible_pct >= 0.25 THEN 'high'
               WHEN dual_eligible_pct IS NULL THEN 'unknown' ELSE 'middle' END AS dual_band
FROM (
    SELECT geography_code AS county_code, performance_year, geography_name, state_code, total_beneficiaries,
           ffs_beneficiaries_count,
           CASE WHEN isfinite(COLUMNS('(.*_pct|.*_per_.*)')) THEN COLUMNS('(.*_pct|.*_per_.*)') END AS '\1'
    FROM silver_medicare
    WHERE lower(geography_level) = 'county' AND beneficiary_age_level = 'All'
      AND geography_code IS NOT NULL AND performance_year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY geography_code, performance_year ORDER BY medicare_bk_hash) = 1
)

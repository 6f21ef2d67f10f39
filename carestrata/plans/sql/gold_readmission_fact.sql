SELECT results.*, dual_eligible_pct, coalesce(dual_band, 'unknown') AS dual_band
FROM (
    SELECT readmission_bk_hash, facility_id, r.state_code, performance_year,
           coalesce(condition_name, 'Unknown') AS condition_name, number_of_discharges, number_of_readmissions,
           CASE WHEN isfinite(excess_readmission_ratio) THEN excess_readmission_ratio::DOUBLE END AS ratio,
           CASE WHEN ratio <> 1 THEN ratio > 1 END AS is_excess,
           provider_number IS NOT NULL AS provider_found, bed_count,
           CASE cbsa_urban_rural_ind_std WHEN 'R' THEN 'rural' WHEN 'U' THEN 'urban' ELSE 'unknown' END AS area_type,
           fips_state_code || fips_county_code AS county_code
    FROM silver_readmission r LEFT JOIN silver_provider ON provider_number = facility_id
) results LEFT JOIN county_years USING (county_code, performance_year)

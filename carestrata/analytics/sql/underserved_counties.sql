SELECT county_code, performance_year, total_beneficiaries, dual_band, count(provider_bk_hash) AS active_hospitals,
       coalesce(sum(bed_count) FILTER (bed_count > 0), 0)::BIGINT AS beds,
       CASE WHEN total_beneficiaries > 0 THEN 1000 * beds / total_beneficiaries END AS beds_per_1000,
       active_hospitals = 0 OR coalesce(beds_per_1000 < 10, false) AS is_underserved
FROM (SELECT * FROM county_years QUALIFY performance_year = max(performance_year) OVER (PARTITION BY county_code))
LEFT JOIN silver_provider ON fips_state_code || fips_county_code = county_code
                         AND provider_category_code = '01' AND program_termination_code = '00'
GROUP BY county_code, performance_year, total_beneficiaries, dual_band

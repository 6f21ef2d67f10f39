SELECT county_code, performance_year, geography_name, state_code, ffs_beneficiaries_count, dual_eligible_pct,
       acute_readmission_pct, standardized_medicare_payment_per_capita, dual_band,
       coalesce(providers, 0) AS provider_count,
       CASE WHEN rural > urban THEN 'rural' WHEN rural + urban > 0 THEN 'urban' ELSE 'unknown' END AS county_type,
       coalesce(rated, 0) AS rated_count, mean_ratio
FROM county_years
LEFT JOIN (
    SELECT fips_state_code || fips_county_code AS county_code, count(*) AS providers,
           count(*) FILTER (cbsa_urban_rural_ind_std = 'R') AS rural,
           count(*) FILTER (cbsa_urban_rural_ind_std = 'U') AS urban
    FROM silver_provider GROUP BY ALL
) USING (county_code)
LEFT JOIN (
    SELECT county_code, performance_year, count(ratio) AS rated, avg(ratio) AS mean_ratio
    FROM gold_readmission_fact GROUP BY ALL
) USING (county_code, performance_year)

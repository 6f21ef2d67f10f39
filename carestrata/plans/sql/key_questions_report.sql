SELECT performance_year, top_facility_id, top_mean_ratio, rural_ratio, urban_ratio, top_condition, top_condition_share,
       medicaid_correlation, rural_high_excess_spending
FROM (SELECT performance_year FROM gold_readmission_fact UNION SELECT performance_year FROM gold_county_year)
LEFT JOIN (
    SELECT performance_year, facility_id AS top_facility_id, mean_ratio AS top_mean_ratio
    FROM gold_top_hospitals WHERE rank_in_year = 1
) USING (performance_year)
LEFT JOIN (
    SELECT performance_year, max(mean_ratio) FILTER (area_type = 'rural') AS rural_ratio,
           max(mean_ratio) FILTER (area_type = 'urban') AS urban_ratio
    FROM gold_rural_vs_urban GROUP BY ALL
) USING (performance_year)
LEFT JOIN (
    SELECT performance_year, min(condition_name) AS top_condition, max(share_of_year) AS top_condition_share
    FROM gold_condition_drivers WHERE rank_in_year = 1 GROUP BY ALL
) USING (performance_year)
LEFT JOIN (
    SELECT performance_year, correlation AS medicaid_correlation
    FROM gold_medicaid_correlation WHERE outcome = 'county_rate'
) USING (performance_year)
LEFT JOIN (
    SELECT performance_year, excess_spending AS rural_high_excess_spending
    FROM gold_spending_gap WHERE county_type = 'rural' AND dual_band = 'high'
) USING (performance_year)
WHERE performance_year IS NOT NULL

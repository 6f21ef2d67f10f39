SELECT performance_year, outcome, count(x + y) AS county_count,
       CASE WHEN count(DISTINCT x + 0 * y) > 1 AND count(DISTINCT y + 0 * x) > 1 THEN corr(y, x) END AS correlation,
       CASE WHEN count(DISTINCT x + 0 * y) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x + 0 * y) > 1 THEN regr_intercept(y, x) END AS intercept
FROM (
    SELECT performance_year, dual_eligible_pct AS x, unnest(['county_rate', 'hospital_ratio']) AS outcome,
           unnest([acute_readmission_pct, mean_ratio]) AS y
    FROM gold_county_year
) GROUP BY ALL

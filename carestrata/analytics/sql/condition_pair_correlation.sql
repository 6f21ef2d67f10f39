WITH ratios AS (
    SELECT facility_id, performance_year, unnest(['ami', 'cabg', 'copd', 'hf', 'hip_knee', 'pn']) AS name,
           unnest([ami_ratio, cabg_ratio, copd_ratio, hf_ratio, hip_knee_ratio, pn_ratio]) AS ratio
    FROM (SELECT * FROM gold_hospital_scorecard UNION ALL BY NAME SELECT '' AS facility_id, 0 AS performance_year)
)
SELECT a.name AS condition_a, b.name AS condition_b, count(a.ratio + b.ratio) AS hospital_years,
       count(*) FILTER (a.ratio > 1 AND b.ratio > 1) AS both_excess,
       nullif(corr(a.ratio, b.ratio), 'NaN') AS correlation
FROM ratios a JOIN ratios b USING (facility_id, performance_year) WHERE a.name < b.name GROUP BY ALL

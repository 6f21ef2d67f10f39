SELECT CASE WHEN bed_count BETWEEN 1 AND 99 THEN 'small' WHEN bed_count BETWEEN 100 AND 299 THEN 'medium'
            WHEN bed_count >= 300 THEN 'large' ELSE 'unknown' END AS size_band,
       area_type, condition_name, count(DISTINCT facility_id) AS facility_count, count(*) AS measure_count,
       count(*) FILTER (number_of_readmissions IS NULL) / count(*) AS suppressed_share, avg(ratio) AS mean_ratio,
       quantile_cont(ratio, 0.25) AS lower_quartile, quantile_cont(ratio, 0.5) AS median_ratio,
       quantile_cont(ratio, 0.75) AS upper_quartile
FROM gold_readmission_fact WHERE area_type <> 'unknown' GROUP BY ALL

SELECT performance_year, condition_name, count(rural) AS rural_hospitals, count(urban) AS urban_hospitals,
       avg(rural) - avg(urban) AS gap,
       sqrt(var_samp(rural) / count(rural) + var_samp(urban) / count(urban)) AS standard_error,
       gap / nullif(standard_error, 0) AS t_statistic, abs(t_statistic) > 1.96 AS is_significant
FROM (
    SELECT performance_year, condition_name, facility_id,
           avg(ratio) FILTER (area_type = 'rural') AS rural, avg(ratio) FILTER (area_type = 'urban') AS urban
    FROM gold_readmission_fact
    WHERE ratio IS NOT NULL AND performance_year IS NOT NULL AND area_type <> 'unknown' AND condition_name <> 'Unknown'
    GROUP BY ALL
) GROUP BY performance_year, condition_name

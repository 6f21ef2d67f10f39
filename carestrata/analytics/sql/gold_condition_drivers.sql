SELECT * EXCLUDE (readmission_rate),
       readmissions / nullif(sum(readmissions) OVER (PARTITION BY performance_year), 0) AS share_of_year,
       readmission_rate, rank() OVER (PARTITION BY performance_year ORDER BY readmissions DESC)::INT AS rank_in_year
FROM (
    SELECT performance_year, coalesce(condition_name, 'Unknown') AS condition_name, count(*) AS measure_count,
           count(*) - count(number_of_readmissions) AS suppressed_count,
           coalesce(sum(number_of_readmissions), 0)::BIGINT AS readmissions,
           sum(number_of_readmissions) FILTER (number_of_discharges IS NOT NULL)
               / nullif(sum(number_of_discharges) FILTER (number_of_readmissions IS NOT NULL), 0) AS readmission_rate
    FROM silver_readmission WHERE performance_year IS NOT NULL GROUP BY ALL
)

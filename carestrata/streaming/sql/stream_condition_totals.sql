SELECT performance_year, coalesce(condition_name, 'Unknown') AS condition_name, count(*) AS measure_count,
       count(*) FILTER (is_excess_readmission) AS excess_count,
       coalesce(sum(number_of_readmissions), 0)::BIGINT AS readmissions,
       coalesce(sum(number_of_discharges), 0)::BIGINT AS discharges
FROM silver_readmission WHERE performance_year IS NOT NULL GROUP BY ALL

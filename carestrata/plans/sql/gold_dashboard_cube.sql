SELECT grouping(performance_year, state_code, area_type, condition_name)::INT AS rolled_up,
       performance_year, state_code, area_type, condition_name,
       count(*) AS measure_count, count(DISTINCT facility_id) AS facility_count,
       count(*) FILTER (is_excess) AS excess_count,
       coalesce(sum(number_of_discharges), 0)::BIGINT AS discharges,
       coalesce(sum(number_of_readmissions), 0)::BIGINT AS readmissions, avg(ratio) AS mean_ratio
FROM gold_readmission_fact
GROUP BY CUBE (performance_year, state_code, area_type, condition_name)
HAVING count(*) > 0

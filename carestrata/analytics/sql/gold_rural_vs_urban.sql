SELECT performance_year, area_type, count(DISTINCT facility_id) AS facility_count, count(*) AS measure_count,
       count(ratio) AS rated_count, avg(ratio) AS mean_ratio,
       sum(ratio * number_of_discharges) FILTER (number_of_discharges > 0)
           / sum(number_of_discharges) FILTER (number_of_discharges > 0 AND ratio IS NOT NULL) AS weighted_ratio,
       count(*) FILTER (is_excess) / nullif(count(is_excess), 0) AS excess_share
FROM gold_readmission_fact WHERE performance_year IS NOT NULL GROUP BY ALL

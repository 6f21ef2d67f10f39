SELECT performance_year,
       row_number() OVER (PARTITION BY performance_year ORDER BY mean_ratio DESC, facility_id)::INT AS rank_in_year,
       facility_id, facility_name, measure_count, excess_count, mean_ratio, max_ratio
FROM gold_hospital_scorecard QUALIFY rank_in_year <= 20

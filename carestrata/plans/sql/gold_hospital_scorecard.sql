SELECT facility_id, performance_year, min(facility_name) AS facility_name, count(*) AS measure_count,
       count(*) FILTER (ratio > 1) AS excess_count, avg(ratio) AS mean_ratio, max(ratio) AS max_ratio,
       avg(ratio) FILTER (condition_code = 'AMI') AS ami_ratio,
       avg(ratio) FILTER (condition_code = 'CABG') AS cabg_ratio,
       avg(ratio) FILTER (condition_code = 'COPD') AS copd_ratio,
       avg(ratio) FILTER (condition_code = 'HF') AS hf_ratio,
       avg(ratio) FILTER (condition_code IN ('THA/TKA', 'HIP-KNEE')) AS hip_knee_ratio,
       avg(ratio) FILTER (condition_code = 'PN') AS pn_ratio
FROM rated_results GROUP BY ALL

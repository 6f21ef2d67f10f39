SELECT *, count(*) OVER (PARTITION BY performance_year, condition_name) AS peer_count,
       percent_rank() OVER (PARTITION BY performance_year, condition_name ORDER BY ratio) AS national_percentile,
       CASE WHEN state_code IS NOT NULL
            THEN rank() OVER (PARTITION BY performance_year, condition_name, state_code ORDER BY ratio DESC)
       END AS state_rank
FROM (
    SELECT facility_id, performance_year, condition_name, min(state_code) AS state_code, avg(ratio) AS ratio
    FROM rated_results WHERE condition_name IS NOT NULL GROUP BY ALL
)

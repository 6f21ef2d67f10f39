SELECT facility_id, min(performance_year) AS first_year, max(performance_year) AS last_year,
       count(*)::INT AS year_count, avg(ratio) AS mean_ratio,
       first(performance_year ORDER BY ratio DESC, performance_year) AS worst_year,
       max(performance_year) = (SELECT max(performance_year) FROM gold_hospital_scorecard) AS is_ongoing
FROM (
    SELECT *, count(*) FILTER (is_first) OVER (PARTITION BY facility_id ORDER BY performance_year) AS streak
    FROM (
        SELECT facility_id, performance_year, mean_ratio AS ratio,
               lag(performance_year) OVER (PARTITION BY facility_id ORDER BY performance_year)
                   IS DISTINCT FROM (performance_year - 1) AS is_first
        FROM gold_hospital_scorecard WHERE mean_ratio > 1
    )
) GROUP BY facility_id, streak HAVING count(*) >= 3

WITH measures AS (
    SELECT facility_id, performance_year, area_type, dual_eligible_pct, condition_name,
           sum(ratio * number_of_discharges) / sum(number_of_discharges) AS score, sum(number_of_discharges) AS weight
    FROM gold_readmission_fact
    WHERE number_of_discharges > 0 AND condition_name <> 'Unknown' AND ratio + dual_eligible_pct IS NOT NULL
    GROUP BY ALL
), peers AS (
    SELECT facility_id, performance_year,
           (1 + 5 * (rank() OVER (whole_year ORDER BY dual_eligible_pct) - 1) // count(*) OVER whole_year)::INT
               AS peer_group
    FROM (SELECT DISTINCT facility_id, performance_year, dual_eligible_pct FROM measures)
    WINDOW whole_year AS (PARTITION BY performance_year)
)
SELECT facility_id, performance_year, area_type, peer_group, count(*) AS condition_count,
       sum(weight * greatest(score - 1, 0)) / sum(weight) AS national_excess,
       sum(weight * greatest(score - peer_median, 0)) / sum(weight) AS peer_excess,
       national_excess - peer_excess AS relief
FROM (
    SELECT *, median(score) OVER (PARTITION BY performance_year, peer_group, condition_name) AS peer_median
    FROM measures JOIN peers USING (facility_id, performance_year)
) GROUP BY facility_id, performance_year, area_type, peer_group

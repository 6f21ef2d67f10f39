SELECT *, excess_readmissions / sum(excess_readmissions) OVER whole_year AS share_of_year,
       sum(excess_readmissions) OVER (whole_year ORDER BY excess_readmissions DESC)
           / sum(excess_readmissions) OVER whole_year AS cumulative_share
FROM (
    SELECT performance_year, facility_id, count(*) AS measures_in_excess,
           sum(number_of_discharges * (predicted_readmission_rate::DOUBLE - expected_readmission_rate::DOUBLE) / 100)
               AS excess_readmissions
    FROM silver_readmission
    WHERE facility_id IS NOT NULL AND performance_year IS NOT NULL AND number_of_discharges > 0
      AND isfinite(predicted_readmission_rate) AND predicted_readmission_rate > expected_readmission_rate
      AND expected_readmission_rate > 0
    GROUP BY ALL
)
WINDOW whole_year AS (PARTITION BY performance_year)

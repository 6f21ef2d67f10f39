SELECT *, median(abs(payment - state_median)) OVER (PARTITION BY state_code, performance_year) AS median_deviation,
       CASE WHEN peer_count >= 5 THEN 0.6745 * (payment - state_median) / nullif(median_deviation, 0) END
           AS robust_score,
       coalesce(abs(robust_score) > 3.5, false) AS is_outlier
FROM (
    SELECT county_code, performance_year, state_code, count(*) OVER peers AS peer_count,
           standardized_medicare_payment_per_capita AS payment, median(payment) OVER peers AS state_median
    FROM county_years WHERE state_code IS NOT NULL AND payment IS NOT NULL
    WINDOW peers AS (PARTITION BY state_code, performance_year)
)

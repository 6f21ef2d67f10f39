SELECT * EXCLUDE (spent), spent / beneficiaries AS payment_per_capita,
       sum(spent) OVER whole_year / sum(beneficiaries) OVER whole_year AS overall_per_capita,
       payment_per_capita - overall_per_capita AS gap_per_capita, gap_per_capita * beneficiaries AS excess_spending
FROM (
    SELECT performance_year, county_type, dual_band, count(*) AS county_count,
           sum(ffs_beneficiaries_count)::BIGINT AS beneficiaries,
           sum(ffs_beneficiaries_count * standardized_medicare_payment_per_capita) AS spent
    FROM gold_county_year
    WHERE ffs_beneficiaries_count > 0 AND standardized_medicare_payment_per_capita IS NOT NULL GROUP BY ALL
)
WINDOW whole_year AS (PARTITION BY performance_year)

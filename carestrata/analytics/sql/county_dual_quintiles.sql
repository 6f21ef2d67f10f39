SELECT performance_year, quintile, count(*) AS county_count,
       min(dual_eligible_pct) AS lowest_share, max(dual_eligible_pct) AS highest_share,
       sum(rate * weight) / sum(weight) FILTER (rate IS NOT NULL) AS readmission_rate,
       sum(payment * weight) / sum(weight) FILTER (payment IS NOT NULL) AS payment_per_capita,
       sum(visits * weight) / sum(weight) FILTER (visits IS NOT NULL) AS er_visits
FROM (
    SELECT performance_year, dual_eligible_pct, acute_readmission_pct AS rate,
           standardized_medicare_payment_per_capita AS payment, er_visits_per_1000_beneficiaries AS visits,
           if(ffs_beneficiaries_count > 0, ffs_beneficiaries_count, NULL) AS weight,
           (1 + 5 * (rank() OVER (whole_year ORDER BY dual_eligible_pct) - 1) // count(*) OVER whole_year)::INT
               AS quintile
    FROM county_years WHERE dual_eligible_pct IS NOT NULL
    WINDOW whole_year AS (PARTITION BY performance_year)
) GROUP BY ALL

WITH nation AS (
    SELECT performance_year, standardized_medicare_payment_per_capita AS payment FROM silver_medicare
    WHERE geography_name = 'National' AND beneficiary_age_level = 'All' AND isfinite(payment) AND payment > 0
)
SELECT spans.*, pow(last_payment / first_payment, 1 / (last_year - first_year)) AS yearly_factor,
       pow(late.payment / early.payment, 1 / (last_year - first_year)) AS national_factor,
       yearly_factor / national_factor AS relative_factor
FROM (
    SELECT county_code, min(performance_year) AS first_year, max(performance_year) AS last_year,
           first(standardized_medicare_payment_per_capita ORDER BY performance_year) AS first_payment,
           last(standardized_medicare_payment_per_capita ORDER BY performance_year) AS last_payment
    FROM county_years WHERE standardized_medicare_payment_per_capita > 0 GROUP BY ALL HAVING count(*) > 1
) spans
LEFT JOIN nation early ON early.performance_year = first_year
LEFT JOIN nation late ON late.performance_year = last_year

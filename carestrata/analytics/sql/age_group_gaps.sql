WITH figures AS (
    SELECT * FROM (
        SELECT geography_code AS county_code, performance_year, beneficiary_age_level AS age,
               ffs_beneficiaries_count AS heads, acute_readmission_pct AS readmission_rate,
               standardized_medicare_payment_per_capita AS payment_per_capita,
               er_visits_per_1000_beneficiaries AS er_visits
        FROM silver_medicare WHERE lower(geography_level) = 'county'
        QUALIFY row_number() OVER (PARTITION BY county_code, performance_year, age ORDER BY medicare_bk_hash) = 1
    ) UNPIVOT (figure FOR outcome IN (readmission_rate, payment_per_capita, er_visits)) WHERE isfinite(figure)
)
SELECT *, younger_mean - older_mean AS gap
FROM (
    SELECT performance_year, coalesce(dual_band, 'unknown') AS dual_band, outcome, count(*) AS county_count,
           sum(younger.figure * younger.heads) / sum(younger.heads) AS younger_mean,
           sum(older.figure * younger.heads) / sum(younger.heads) AS older_mean
    FROM figures younger JOIN figures older USING (county_code, performance_year, outcome)
    LEFT JOIN county_years USING (county_code, performance_year)
    WHERE younger.age = '<65' AND older.age = '>=65' AND younger.heads > 0
    GROUP BY ALL
)

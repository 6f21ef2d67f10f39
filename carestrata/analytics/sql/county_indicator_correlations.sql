WITH figures AS (
    SELECT county_code, performance_year, name, figure FROM county_years
    UNPIVOT INCLUDE NULLS (figure FOR name IN (
        acute_readmission_pct, black_beneficiary_pct, dual_eligible_pct, er_visits_per_1000_beneficiaries,
        hispanic_beneficiary_pct, standardized_medicare_payment_per_capita))
)
SELECT performance_year, indicator_a, indicator_b, count(x + y) AS county_count,
       nullif(corr(x, y), 'NaN') AS pearson, nullif(corr(x_rank, y_rank) FILTER (x + y IS NOT NULL), 'NaN') AS spearman
FROM (
    SELECT *, (rank() OVER (pair ORDER BY x) + count(*) OVER (pair ORDER BY x)) / 2 AS x_rank,
           (rank() OVER (pair ORDER BY y) + count(*) OVER (pair ORDER BY y)) / 2 AS y_rank
    FROM (
        SELECT performance_year, a.name AS indicator_a, b.name AS indicator_b, a.figure AS x, b.figure AS y
        FROM figures a JOIN figures b USING (county_code, performance_year) WHERE a.name < b.name
    )
    WINDOW pair AS (PARTITION BY performance_year, indicator_a, indicator_b, x + y IS NULL)
) GROUP BY ALL

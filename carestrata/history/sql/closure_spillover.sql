WITH losses AS (
    SELECT fips_state_code || fips_county_code AS county_code, closure_year, count(*) AS closures
    FROM closed_hospitals JOIN silver_provider USING (provider_number) GROUP BY ALL
), changes AS (
    SELECT county_code, closure_year, outcome,
           avg(figure) FILTER (performance_year IN (closure_year - 2, closure_year - 1)) AS mean_before,
           avg(figure) FILTER (performance_year IN (closure_year + 1, closure_year + 2)) AS mean_after,
           mean_after - mean_before AS county_change
    FROM (
        SELECT county_code, performance_year, unnest(['readmission_rate', 'er_visits']) AS outcome,
               unnest([acute_readmission_pct, er_visits_per_1000_beneficiaries]) AS figure
        FROM county_years
    ), (SELECT DISTINCT closure_year FROM losses)
    GROUP BY county_code, closure_year, outcome
), controls AS (
    SELECT closure_year, outcome, count(county_change) AS counties, avg(county_change) AS control_change
    FROM changes ANTI JOIN losses USING (county_code)
    WHERE county_code IN (SELECT county_code FROM underserved_counties WHERE active_hospitals > 0)
    GROUP BY ALL
)
SELECT county_code, closure_year, outcome, closures, mean_before, mean_after, county_change,
       coalesce(counties, 0) AS control_count, control_change, county_change - control_change AS effect,
       avg(effect) OVER (PARTITION BY outcome) AS overall_effect
FROM losses JOIN changes USING (county_code, closure_year) LEFT JOIN controls USING (closure_year, outcome)

WITH gaps AS (
    SELECT dual_band, performance_year,
           count(*) FILTER (area_type = 'rural') AS rural_hospitals,
           count(*) FILTER (area_type = 'urban') AS urban_hospitals,
           avg(score) FILTER (area_type = 'rural') AS rural_mean, avg(score) FILTER (area_type = 'urban') AS urban_mean,
           rural_mean - urban_mean AS gap
    FROM (
        SELECT dual_band, performance_year, area_type, facility_id, avg(ratio) AS score
        FROM gold_readmission_fact WHERE ratio IS NOT NULL AND 'unknown' NOT IN (area_type, dual_band) GROUP BY ALL
    ) GROUP BY dual_band, performance_year
)
SELECT *, (
    SELECT count(*) FROM gaps earlier
    WHERE earlier.dual_band = gaps.dual_band AND earlier.performance_year <= gaps.performance_year
      AND gaps.performance_year - earlier.performance_year + 1 = (
          SELECT count(*) FROM gaps worse
          WHERE worse.dual_band = gaps.dual_band AND worse.gap > 0
            AND worse.performance_year BETWEEN earlier.performance_year AND gaps.performance_year)
)::INT AS years_worse
FROM gaps

-- The results that name a hospital and a year and have a finite ratio.
SELECT *, excess_readmission_ratio::DOUBLE AS ratio
FROM silver_readmission
WHERE facility_id IS NOT NULL AND performance_year IS NOT NULL AND isfinite(excess_readmission_ratio)

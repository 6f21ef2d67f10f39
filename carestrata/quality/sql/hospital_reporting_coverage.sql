SELECT performance_year, area_type, count(measures) AS rated_hospitals, avg(measures) AS measures_per_hospital,
       count(*) AS active_hospitals, rated_hospitals / active_hospitals AS rated_share
FROM (
    SELECT provider_number AS facility_id, performance_year,
           CASE cbsa_urban_rural_ind_std WHEN 'R' THEN 'rural' WHEN 'U' THEN 'urban' ELSE 'unknown' END AS area_type
    FROM silver_provider, (SELECT DISTINCT performance_year FROM rated_results)
    WHERE provider_category_code = '01' AND program_termination_code = '00'
) LEFT JOIN (
    SELECT facility_id, performance_year, count(*) AS measures FROM rated_results GROUP BY ALL
) USING (facility_id, performance_year)
GROUP BY performance_year, area_type

WITH uses AS (
    SELECT 'facility' AS link_name, facility_id AS code, count(*) AS referring_rows FROM silver_readmission GROUP BY ALL
    UNION ALL
    SELECT 'county', fips_state_code || fips_county_code, count(*) FROM silver_provider GROUP BY ALL
), targets AS (
    SELECT 'facility' AS link_name, provider_number AS code FROM silver_provider
    UNION
    SELECT 'county', geography_code FROM silver_medicare WHERE lower(geography_level) = 'county'
)
SELECT missing.link_name, missing.code AS missing_key, referring_rows, count(targets.code) AS candidate_count,
       CASE WHEN count(targets.code) = 1 THEN min(targets.code) END AS suggested_key
FROM (SELECT * FROM uses ANTI JOIN targets USING (link_name, code) WHERE code IS NOT NULL) missing
LEFT JOIN targets ON targets.link_name = missing.link_name
    AND nullif(upper(ltrim(trim(targets.code, ' '), '0')), '') = upper(ltrim(trim(missing.code, ' '), '0'))
GROUP BY ALL

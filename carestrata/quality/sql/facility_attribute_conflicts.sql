SELECT * EXCLUDE (plain), coalesce(plain[1] <> plain[2], false) AS name_differs,
       coalesce(plain[3] <> plain[4], false) AS state_differs
FROM (
    SELECT facility_id, r.facility_name AS reported_name, p.facility_name AS registered_name,
           r.state_code AS reported_state, p.state_code AS registered_state,
           [nullif(trim(regexp_replace(upper(cell), ' +', ' ', 'g'), ' '), '')
            FOR cell IN [r.facility_name, p.facility_name, r.state_code, p.state_code]] AS plain
    FROM silver_readmission r JOIN silver_provider p ON provider_number = facility_id
    QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY end_date DESC NULLS LAST, readmission_bk_hash) = 1
) WHERE name_differs OR state_differs

-- Compares all pairs in a state. DuckDB's distance counts bytes, so each character in use first gets a
-- one-byte code; that holds for up to 127 different characters.
WITH named AS (
    SELECT *, nullif(trim(regexp_replace(upper(facility_name), ' +', ' ', 'g'), ' '), '') AS name
    FROM (
        SELECT DISTINCT facility_id, state_code, facility_name
        FROM silver_readmission ANTI JOIN silver_provider ON provider_number = facility_id
        UNION ALL BY NAME
        SELECT provider_number, state_code, facility_name FROM silver_provider
    )
), coded AS (
    SELECT *, array_to_string([chr(list_position(alphabet, letter)) FOR letter IN string_split(name, '')], '') AS code
    FROM (
        SELECT *, (SELECT list(DISTINCT letter) FROM (SELECT unnest(string_split(name, '')) AS letter FROM named))
                   AS alphabet
        FROM named
    )
), near AS (
    SELECT orphan.facility_id, provider.provider_number, levenshtein(orphan.code, provider.code) AS distance
    FROM coded orphan JOIN coded provider USING (state_code)
    WHERE orphan.facility_id IS NOT NULL AND provider.provider_number IS NOT NULL AND distance <= 2
)
SELECT facility_id, first(provider_number ORDER BY distance, provider_number) AS provider_number,
       min(distance)::INT AS edit_distance, count(DISTINCT provider_number) AS candidate_count
FROM (SELECT DISTINCT facility_id FROM named WHERE facility_id IS NOT NULL) LEFT JOIN near USING (facility_id)
GROUP BY facility_id

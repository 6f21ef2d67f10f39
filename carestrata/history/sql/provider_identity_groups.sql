WITH RECURSIVE sightings AS (
    SELECT DISTINCT provider_number, nullif(zip_code, '') AS zip_code,
           nullif(trim(regexp_replace(upper(facility_name), ' +', ' ', 'g'), ' '), '') AS name
    FROM clean_provider WHERE provider_number <> ''
), reachable AS (
    SELECT provider_number, provider_number AS reached FROM sightings
    UNION
    SELECT reachable.provider_number, there.provider_number
    FROM reachable JOIN sightings here ON here.provider_number = reached JOIN sightings there USING (zip_code, name)
)
SELECT provider_number, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL

SELECT provider_number, version_number, facility_name, cbsa_urban_rural_ind_std, bed_count, program_termination_code,
       min(load_timestamp) AS valid_from,
       lead(valid_from) OVER (PARTITION BY provider_number ORDER BY version_number) AS valid_to,
       valid_to IS NULL AS is_current, count(*) AS load_count
FROM (
    SELECT *, count(*) FILTER (differs) OVER (PARTITION BY provider_number ORDER BY load_timestamp)::INT
               AS version_number
    FROM (
        SELECT *, (facility_name, cbsa_urban_rural_ind_std, bed_count, program_termination_code) AS tracked,
               tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY provider_number ORDER BY load_timestamp)
                   AS differs
        FROM (
            SELECT * FROM clean_provider WHERE provider_number <> ''
            QUALIFY place = min(place) OVER (PARTITION BY provider_number, load_timestamp)
        )
    )
)
GROUP BY provider_number, version_number, facility_name, cbsa_urban_rural_ind_std, bed_count, program_termination_code

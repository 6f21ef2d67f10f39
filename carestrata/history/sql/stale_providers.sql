SELECT * FROM (
    SELECT provider_number, facility_name, state_code, load_timestamp AS last_loaded, source_data AS last_file,
           ((SELECT make_timestamp(epoch_us(max(load_timestamp)))::DATE FROM raw_provider)
            - make_timestamp(epoch_us(load_timestamp))::DATE)::INT AS days_behind,
           (SELECT count(DISTINCT load_timestamp) FROM raw_provider WHERE load_timestamp > winner.load_timestamp)
               AS later_loads
    FROM clean_provider winner WHERE place = 1 AND provider_number <> '' AND program_termination_code = '00'
) WHERE days_behind > 730

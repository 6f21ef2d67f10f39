SELECT * EXCLUDE (rescued_data, source_code, source_data, load_timestamp, delivered, tie_order, place) REPLACE (
    md5(coalesce(upper(provider_number), '')) AS provider_bk_hash,
    upper(provider_number) AS provider_number,
    array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(facility_name, ' ')], ' ')
        AS facility_name,
    array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(city_name, ' ')], ' ') AS city_name,
    upper(state_code) AS state_code,
    upper(zip_code) AS zip_code,
    upper(fips_state_code) AS fips_state_code,
    upper(fips_county_code) AS fips_county_code,
    upper(cbsa_code) AS cbsa_code,
    upper(cbsa_urban_rural_ind) AS cbsa_urban_rural_ind,
    upper(provider_category_code) AS provider_category_code,
    upper(provider_category_subtype_code) AS provider_category_subtype_code,
    upper(general_facility_type_code) AS general_facility_type_code,
    upper(program_termination_code) AS program_termination_code)
FROM (
    SELECT * FROM clean_provider
    QUALIFY row_number() OVER (
        PARTITION BY coalesce(upper(provider_number), '') ORDER BY load_timestamp DESC, source_data DESC, tie_order DESC
    ) = 1
)

-- Every bronze provider row in silver form; place 1 is the winner of its key.
SELECT *, row_number() OVER (
           PARTITION BY provider_bk_hash ORDER BY load_timestamp DESC, source_data DESC, tie_order DESC
       ) AS place
FROM (
    SELECT md5(coalesce(texts[1], '')) AS provider_bk_hash,
           texts[1] AS provider_number, texts[2] AS facility_name, texts[3] AS city_name, texts[4] AS state_code,
           texts[5] AS zip_code, texts[6] AS fips_state_code, texts[7] AS fips_county_code, texts[8] AS cbsa_code,
           texts[9] AS cbsa_urban_rural_ind,
           CASE delivered[9] WHEN '001' THEN 'U' WHEN '002' THEN 'R' ELSE delivered[9] END AS cbsa_urban_rural_ind_std,
           texts[10] AS provider_category_code, texts[11] AS provider_category_subtype_code,
           texts[12] AS general_facility_type_code,
           try_cast(wholes[13] AS INT) AS bed_count, try_cast(wholes[14] AS INT) AS certified_bed_count,
           days[15] AS certification_date, days[16] AS original_participation_date,
           texts[17] AS program_termination_code,
           rescued_data, source_code, source_data, load_timestamp, delivered, tie_order
    FROM read_cells WHERE feed = 'provider'
)

-- Every bronze spending row in silver form; place 1 is the winner of its key.
SELECT *, row_number() OVER (
           PARTITION BY medicare_bk_hash ORDER BY load_timestamp DESC, source_data DESC, tie_order DESC
       ) AS place
FROM (
    SELECT md5(concat_ws('|', try_cast(wholes[1] AS INT), texts[3], texts[5])) AS medicare_bk_hash,
           try_cast(wholes[1] AS INT) AS performance_year,
           texts[2] AS geography_level, texts[3] AS geography_name, texts[4] AS geography_code,
           CASE lower(delivered[2]) WHEN 'state' THEN delivered[3]
                                    WHEN 'county' THEN string_split(delivered[3], '-')[1] END AS state_code,
           CASE lower(delivered[2]) WHEN 'county' THEN string_split(delivered[3], '-')[2] END AS county_name,
           texts[5] AS beneficiary_age_level, wholes[6] AS total_beneficiaries, wholes[7] AS ffs_beneficiaries_count,
           reals[8]::DOUBLE AS dual_eligible_pct,
           reals[9]::DOUBLE AS female_beneficiary_pct, reals[10]::DOUBLE AS male_beneficiary_pct,
           reals[11]::DOUBLE AS white_beneficiary_pct, reals[12]::DOUBLE AS black_beneficiary_pct,
           reals[13]::DOUBLE AS hispanic_beneficiary_pct, reals[14]::DOUBLE AS other_race_beneficiary_pct,
           wholes[15] AS acute_readmission_count, reals[16]::DOUBLE AS acute_readmission_pct,
           reals[17]::DOUBLE AS medicare_payment_per_capita,
           reals[18]::DOUBLE AS standardized_medicare_payment_per_capita,
           reals[19]::DOUBLE AS er_visits_per_1000_beneficiaries,
           rescued_data, source_code, source_data, load_timestamp, delivered, tie_order
    FROM read_cells WHERE feed = 'medicare'
)

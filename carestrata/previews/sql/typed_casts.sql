SELECT * EXCLUDE (medicare_bk_hash, state_code, county_name, rescued_data, source_code, source_data, load_timestamp,
                  delivered, tie_order, place)
         REPLACE (delivered[2] AS geography_level, delivered[3] AS geography_name, delivered[4] AS geography_code,
                  delivered[5] AS beneficiary_age_level)
FROM clean_medicare

SELECT prvdr_num AS provider_number, fac_name AS facility_name, city_name, state_cd AS state_code, zip_cd AS zip_code,
       fips_state_cd AS fips_state_code, fips_cnty_cd AS fips_county_code, cbsa_cd AS cbsa_code,
       cbsa_urbn_rrl_ind AS cbsa_urban_rural_ind, prvdr_ctgry_cd AS provider_category_code,
       prvdr_ctgry_sbtyp_cd AS provider_category_subtype_code, gnrl_fac_type_cd AS general_facility_type_code,
       bed_cnt AS bed_count, crtfd_bed_cnt AS certified_bed_count, crtfctn_dt AS certification_date,
       orgnl_prtcptn_dt AS original_participation_date, pgm_trmntn_cd AS program_termination_code
FROM raw_provider

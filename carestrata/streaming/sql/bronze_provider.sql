SELECT delivered[1] AS prvdr_num, delivered[2] AS fac_name, delivered[3] AS city_name, delivered[4] AS state_cd,
       delivered[5] AS zip_cd, delivered[6] AS fips_state_cd, delivered[7] AS fips_cnty_cd, delivered[8] AS cbsa_cd,
       delivered[9] AS cbsa_urbn_rrl_ind, delivered[10] AS prvdr_ctgry_cd, delivered[11] AS prvdr_ctgry_sbtyp_cd,
       delivered[12] AS gnrl_fac_type_cd, delivered[13] AS bed_cnt, delivered[14] AS crtfd_bed_cnt,
       delivered[15] AS crtfctn_dt, delivered[16] AS orgnl_prtcptn_dt, delivered[17] AS pgm_trmntn_cd,
       rescued_data, file_name AS source_data, feed AS source_code, rescued_data IS NOT NULL AS is_rescued
FROM loaded_rows WHERE feed = 'provider'

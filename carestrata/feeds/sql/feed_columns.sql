-- The delivered columns and the null tokens of each feed.
SELECT * FROM (VALUES
    ('readmission',
     ['facility_name', 'facility_id', 'state', 'measure_name', 'number_of_discharges', 'footnote',
      'excess_readmission_ratio', 'predicted_readmission_rate', 'expected_readmission_rate',
      'number_of_readmissions', 'start_date', 'end_date'],
     ['NA', 'N/A', '', 'Too Few to Report']),
    ('provider',
     ['prvdr_num', 'fac_name', 'city_name', 'state_cd', 'zip_cd', 'fips_state_cd', 'fips_cnty_cd', 'cbsa_cd',
      'cbsa_urbn_rrl_ind', 'prvdr_ctgry_cd', 'prvdr_ctgry_sbtyp_cd', 'gnrl_fac_type_cd', 'bed_cnt',
      'crtfd_bed_cnt', 'crtfctn_dt', 'orgnl_prtcptn_dt', 'pgm_trmntn_cd'],
     ['NA', 'N/A', 'N']),
    ('medicare',
     ['year', 'bene_geo_lvl', 'bene_geo_desc', 'bene_geo_cd', 'bene_age_lvl', 'benes_total_cnt', 'benes_ffs_cnt',
      'bene_dual_pct', 'bene_feml_pct', 'bene_male_pct', 'bene_race_wht_pct', 'bene_race_black_pct',
      'bene_race_hspnc_pct', 'bene_race_othr_pct', 'acute_hosp_readmsn_cnt', 'acute_hosp_readmsn_pct',
      'tot_mdcr_pymt_pc', 'tot_mdcr_stdzd_pymt_pc', 'er_visits_per_1000_benes'],
     ['NA', 'N/A', 'NULL', 'null', '', ' ', '*'])
) feeds(feed, expected, tokens)

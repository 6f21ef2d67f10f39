SELECT delivered[1] AS year, delivered[2] AS bene_geo_lvl, delivered[3] AS bene_geo_desc, delivered[4] AS bene_geo_cd,
       delivered[5] AS bene_age_lvl, delivered[6] AS benes_total_cnt, delivered[7] AS benes_ffs_cnt,
       delivered[8] AS bene_dual_pct, delivered[9] AS bene_feml_pct, delivered[10] AS bene_male_pct,
       delivered[11] AS bene_race_wht_pct, delivered[12] AS bene_race_black_pct, delivered[13] AS bene_race_hspnc_pct,
       delivered[14] AS bene_race_othr_pct, delivered[15] AS acute_hosp_readmsn_cnt,
       delivered[16] AS acute_hosp_readmsn_pct, delivered[17] AS tot_mdcr_pymt_pc,
       delivered[18] AS tot_mdcr_stdzd_pymt_pc, delivered[19] AS er_visits_per_1000_benes,
       rescued_data, file_name AS source_data, feed AS source_code, rescued_data IS NOT NULL AS is_rescued
FROM loaded_rows WHERE feed = 'medicare'

SELECT DISTINCT readmission_bk_hash, facility_id, excess_readmission_ratio, p.facility_name, p.state_code, bed_count
FROM clean_readmission JOIN silver_provider p ON provider_number = facility_id
WHERE cbsa_urban_rural_ind_std = 'R' AND isfinite(excess_readmission_ratio) AND excess_readmission_ratio::DOUBLE >= 1.1

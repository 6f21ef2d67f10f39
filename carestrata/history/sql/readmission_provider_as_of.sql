SELECT readmission_bk_hash, facility_id, end_date, past.version_number,
       past.cbsa_urban_rural_ind_std AS indicator_then, past.bed_count AS beds_then,
       today.cbsa_urban_rural_ind_std AS indicator_now,
       list_sort([indicator_then, indicator_now]) IS NOT DISTINCT FROM ['R', 'U'] AS is_reclassified
FROM silver_readmission
LEFT JOIN provider_history past
    ON past.provider_number = facility_id AND epoch_us(past.valid_from) <= epoch_us(end_date)
   AND coalesce(epoch_us(past.valid_to) > epoch_us(end_date), true)
LEFT JOIN provider_history today ON today.provider_number = facility_id AND today.is_current

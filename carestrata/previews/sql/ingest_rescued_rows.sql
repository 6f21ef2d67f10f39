SELECT source_data, facility_id, measure_name, rescued_data FROM bronze_readmission WHERE is_rescued

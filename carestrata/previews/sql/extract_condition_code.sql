SELECT delivered[2] AS facility_id, delivered[4] AS measure_name, condition_code FROM clean_readmission

SELECT readmission_bk_hash, facility_id, facility_name, state_code, measure_name, start_date, end_date,
       condition_name, condition_code, performance_year, number_of_discharges, number_of_readmissions,
       excess_readmission_ratio, predicted_readmission_rate, expected_readmission_rate, is_excess_readmission,
       footnote, source_code, 'bronze.readmission' AS source_data
FROM clean_readmission WHERE place = 1

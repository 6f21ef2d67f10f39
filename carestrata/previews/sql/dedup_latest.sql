SELECT load_timestamp, source_data,
       delivered[1] AS facility_name, delivered[2] AS facility_id, delivered[3] AS state,
       delivered[4] AS measure_name, delivered[5] AS number_of_discharges, delivered[6] AS footnote,
       delivered[7] AS excess_readmission_ratio, delivered[8] AS predicted_readmission_rate,
       delivered[9] AS expected_readmission_rate, delivered[10] AS number_of_readmissions,
       delivered[11] AS start_date, delivered[12] AS end_date, source_code, readmission_bk_hash
FROM clean_readmission WHERE place = 1

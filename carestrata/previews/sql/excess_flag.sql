SELECT delivered[2] AS facility_id, delivered[7] AS excess_readmission_ratio, is_excess_readmission
FROM clean_readmission

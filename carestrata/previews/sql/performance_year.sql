SELECT delivered[2] AS facility_id, delivered[12] AS end_date, performance_year FROM clean_readmission

SELECT readmission_bk_hash, facility_id, excess_readmission_ratio, source_data, load_timestamp,
       CASE WHEN faults IS NOT NULL THEN 'quarantined'
            WHEN place = min(place) OVER (PARTITION BY readmission_bk_hash, faults) THEN 'loaded'
            ELSE 'superseded' END AS outcome,
       faults
FROM (
    SELECT *, nullif(concat_ws(',',
        if(facility_id IS NULL, 'no_facility', NULL),
        if(coalesce(condition_code, '') = '', 'no_condition', NULL),
        if(start_date IS NULL OR end_date IS NULL, 'no_period', NULL),
        if(list_count(list_select(texts, [5, 7, 8, 9, 10])) > list_count([
               number_of_discharges, excess_readmission_ratio, predicted_readmission_rate,
               expected_readmission_rate, number_of_readmissions]), 'bad_number', NULL)
    ), '') AS faults
    FROM clean_readmission
)

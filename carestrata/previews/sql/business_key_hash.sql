SELECT facility_id, condition_code, start_date, end_date, readmission_bk_hash,
       md5(array_to_string([coalesce(length(part) || ':' || part, '-')
                            FOR part IN [facility_id, condition_code, start_date::VARCHAR, end_date::VARCHAR]], '|'))
           AS unambiguous_hash
FROM clean_readmission

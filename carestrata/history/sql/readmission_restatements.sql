SELECT readmission_bk_hash, load_timestamp, lag(load_timestamp) OVER loads AS previous_load, facility_id,
       lag(excess_readmission_ratio) OVER loads AS old_ratio, excess_readmission_ratio AS new_ratio,
       lag(number_of_discharges) OVER loads AS old_discharges, number_of_discharges AS new_discharges,
       lag(number_of_readmissions) OVER loads AS old_readmissions, number_of_readmissions AS new_readmissions,
       coalesce(lag(is_excess_readmission) OVER loads <> is_excess_readmission, false) AS flag_flipped
FROM (
    SELECT * FROM clean_readmission QUALIFY place = min(place) OVER (PARTITION BY readmission_bk_hash, load_timestamp)
)
WINDOW loads AS (PARTITION BY readmission_bk_hash ORDER BY load_timestamp)
QUALIFY previous_load IS NOT NULL
    AND (old_ratio, old_discharges, old_readmissions) IS DISTINCT FROM (new_ratio, new_discharges, new_readmissions)

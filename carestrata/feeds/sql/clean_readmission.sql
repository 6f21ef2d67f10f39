-- Every bronze readmission row in silver form; place 1 is the winner of its key.
SELECT *, row_number() OVER (
           PARTITION BY readmission_bk_hash ORDER BY load_timestamp DESC, source_data DESC, tie_order DESC
       ) AS place
FROM (
    SELECT md5(concat_ws('|', facility_id, condition_code, start_date, end_date)) AS readmission_bk_hash, *,
           CASE WHEN excess_readmission_ratio > 1 THEN true WHEN excess_readmission_ratio < 1 THEN false END
               AS is_excess_readmission
    FROM (
        SELECT texts[2] AS facility_id, texts[1] AS facility_name, texts[3] AS state_code, texts[4] AS measure_name,
               days[11] AS start_date, days[12] AS end_date,
               regexp_extract(texts[4], 'READM-\d+-(.*)-HRRP', 1) AS condition_code,
               CASE WHEN texts[12] LIKE '__/__/____' THEN year(days[12])::INT END AS performance_year,
               try_cast(wholes[5] AS INT) AS number_of_discharges,
               try_cast(wholes[10] AS INT) AS number_of_readmissions,
               try_cast(reals[7] AS FLOAT) AS excess_readmission_ratio,
               try_cast(reals[8] AS FLOAT) AS predicted_readmission_rate,
               try_cast(reals[9] AS FLOAT) AS expected_readmission_rate,
               texts[6] AS footnote,
               rescued_data, source_code, source_data, load_timestamp, delivered, texts, tie_order
        FROM read_cells WHERE feed = 'readmission'
    ) LEFT JOIN condition_names USING (condition_code)
)

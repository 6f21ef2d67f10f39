SELECT * FROM (
    SELECT file_name AS source_data, dense_rank() OVER (ORDER BY wave) - 1 AS load_batch, rows_at_end AS raw_rows
    FROM bronze_restart_after_stop WHERE feed = 'readmission'
) WHERE raw_rows > 0

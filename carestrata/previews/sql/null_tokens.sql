SELECT CASE WHEN COLUMNS('(.*)') NOT IN ('NA', 'N/A', '', 'Too Few to Report') THEN COLUMNS('(.*)') END AS '\1'
FROM (
    SELECT * EXCLUDE (rescued_data, source_data, source_code, load_timestamp) RENAME (state AS state_code)
    FROM raw_readmission
)

-- All bronze rows, each with its delivered cells as a list.
SELECT 'readmission' AS feed, rescued_data, source_data, source_code, load_timestamp,
       [*COLUMNS(* EXCLUDE (rescued_data, source_data, source_code, load_timestamp))] AS delivered
FROM raw_readmission
UNION ALL
SELECT 'provider', rescued_data, source_data, source_code, load_timestamp,
       [*COLUMNS(* EXCLUDE (rescued_data, source_data, source_code, load_timestamp))]
FROM raw_provider
UNION ALL
SELECT 'medicare', rescued_data, source_data, source_code, load_timestamp,
       [*COLUMNS(* EXCLUDE (rescued_data, source_data, source_code, load_timestamp))]
FROM raw_medicare

-- The data lines of all accepted files, with their cells in the order of the feed's columns.
SELECT feed, file_name, arrived_at, expected,
       [nullif(record[list_position(names, name)], '') FOR name IN expected] AS delivered,
       [name FOR name IN names IF NOT list_contains(expected, name) AND record[list_position(names, name)] <> '']
           AS filled_unknown,
       CASE WHEN len(record) <> len(names) THEN line
            WHEN len(filled_unknown) > 0 THEN to_json(map_from_entries(
                [(name, record[list_position(names, name)]) FOR name IN filled_unknown]))::VARCHAR
       END AS rescued_data
FROM (
    SELECT feed, file_name, arrived_at, expected, names, unnest(lines[2:]) AS line, unnest(records[2:]) AS record
    FROM archived_files WHERE status <> 'rejected'
)

SELECT file_name, feed, status, array_to_string(names, ',') AS header_names,
       CASE WHEN status <> 'empty' THEN
           coalesce(array_to_string([name FOR name IN expected IF NOT list_contains(names, name)], ','), '')
       END AS missing_columns,
       CASE WHEN status <> 'empty' THEN
           coalesce(array_to_string([name FOR name IN names IF NOT list_contains(expected, name)], ','), '')
       END AS unknown_columns,
       len(lines[2:]) AS data_lines
FROM archived_files

SELECT *, count(*) AS times_sent
FROM (SELECT feed, unnest(records[1]) AS header, unnest(names) AS column_name FROM archived_files) GROUP BY ALL

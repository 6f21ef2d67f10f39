SELECT feed, source_data, max(load_timestamp) AS loaded_at, count(*) AS raw_rows, count(rescued_data) AS rescued_rows,
       count(DISTINCT bk_hash) AS key_count, count(*) FILTER (sighting = 1) AS new_keys,
       count(*) FILTER (place = 1) AS winning_rows, count(*) FILTER (place > 1) AS superseded_rows
FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, bk_hash ORDER BY load_timestamp, source_data) AS sighting
    FROM hashed_rows
) GROUP BY ALL

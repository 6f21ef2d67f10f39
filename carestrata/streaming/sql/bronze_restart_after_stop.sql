SELECT file_name, feed, if(arrived_at < TIMESTAMPTZ '2026-04-01 00:00:00+00', 1, 2) AS wave,
       if(wave = 1, coalesce(loaded, 0), 0) AS rows_after_restart,
       coalesce(loaded, 0) AS rows_at_end, coalesce(rescued, 0) AS rescued_rows
FROM archived_files
LEFT JOIN (SELECT file_name, count(*) AS loaded, count(rescued_data) AS rescued FROM loaded_rows GROUP BY ALL)
    USING (file_name)

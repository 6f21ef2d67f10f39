-- Each archived file with its non-blank lines, their fields and its normalized header.
SELECT *, CASE WHEN names IS NULL THEN 'empty'
               WHEN list_contains(names, '') OR list_unique(names) < len(names) THEN 'rejected'
               WHEN list_sort(names) <> list_sort(expected) THEN 'changed'
               WHEN names <> expected THEN 'reordered'
               ELSE 'same' END AS status
FROM (
    SELECT *, [trim(regexp_replace(lower(name), '[^a-z0-9]+', '_', 'g'), '_') FOR name IN records[1]] AS names
    FROM (
        SELECT *, [[if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
                    FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
                   FOR line IN lines] AS records
        FROM (
            SELECT file_name, feed, arrived_at, expected,
                   [line FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
                    IF regexp_matches(line, '\S')] AS lines
            FROM landing_files JOIN feed_columns USING (feed)
        )
    )
)

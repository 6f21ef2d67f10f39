WITH numeric_columns AS (
    SELECT *, CASE WHEN regexp_matches(column_name, '^(year|number_of_.*|.*bed_cnt)$') THEN 'int'
                   WHEN regexp_matches(column_name, '_cnt$') THEN 'bigint'
                   WHEN regexp_matches(column_name, '_(ratio|rate|pct|pc|benes)$') THEN 'real' END AS kind
    FROM (SELECT feed, unnest(expected) AS column_name FROM feed_columns) WHERE kind IS NOT NULL
)
SELECT feed, column_name, coalesce(sum(cells) FILTER (cleared IS NULL), 0)::BIGINT AS absent_rows,
       coalesce(sum(cells) FILTER (parses), 0)::BIGINT AS parsed_rows,
       coalesce(sum(cells) FILTER (cleared IS NOT NULL AND NOT parses), 0)::BIGINT AS failed_rows,
       first(cleared ORDER BY cells DESC, cleared) FILTER (cleared IS NOT NULL AND NOT parses) AS top_failure
FROM (
    SELECT feed, column_name, cleared, count(single_cells.feed) AS cells,
           CASE kind WHEN 'int' THEN try_cast(whole_number AS INT) IS NOT NULL
                     WHEN 'bigint' THEN whole_number IS NOT NULL ELSE real_text IS NOT NULL END AS parses
    FROM numeric_columns LEFT JOIN single_cells USING (feed, column_name) GROUP BY ALL
) GROUP BY ALL

SELECT feed, column_name, cell_text, list_contains(tokens, cell_text) AS is_token, count(*) AS raw_rows,
       count(*) / any_value(table_rows) AS share_of_rows
FROM single_cells JOIN feed_columns USING (feed)
JOIN (SELECT feed, count(*) AS table_rows FROM delivered_rows GROUP BY ALL) USING (feed)
WHERE list_contains([lower(trim(token, ' ')) FOR token IN tokens], lower(trim(cell_text, ' ')))
GROUP BY ALL

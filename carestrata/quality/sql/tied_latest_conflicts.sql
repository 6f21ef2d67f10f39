SELECT * EXCLUDE (variants, expected, tokens),
       array_to_string([name FOR name, i IN expected IF list_unique([cells[i] FOR cells IN variants]) > 1], ',')
           AS differing_columns
FROM (
    SELECT feed, bk_hash, load_timestamp, count(*) AS tied_rows, count(DISTINCT tie_order) AS variant_count,
           count(DISTINCT source_data) AS file_count, list(DISTINCT tie_order) AS variants
    FROM (SELECT * FROM hashed_rows QUALIFY load_timestamp = max(load_timestamp) OVER (PARTITION BY feed, bk_hash))
    GROUP BY ALL HAVING variant_count > 1
) JOIN feed_columns USING (feed)

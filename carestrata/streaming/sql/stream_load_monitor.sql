SELECT feed, make_timestamp(epoch_us(load_timestamp))::DATE AS load_day, count(*) AS raw_rows,
       count(rescued_data) AS rescued_rows,
       count(*) - count(texts[CASE feed WHEN 'provider' THEN 1 WHEN 'readmission' THEN 2 ELSE 3 END])
           AS unidentified_rows,
       max(load_timestamp) AS last_loaded, count(rescued_data) > 0.05 * count(*) AS needs_attention
FROM read_cells GROUP BY ALL

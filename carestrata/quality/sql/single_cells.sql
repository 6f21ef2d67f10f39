-- Every delivered cell with its readings.
SELECT feed, unnest(expected) AS column_name, unnest(delivered) AS cell_text, unnest(texts) AS cleared,
       unnest(wholes) AS whole_number, unnest(reals) AS real_text, unnest(days) AS calendar_day
FROM read_cells

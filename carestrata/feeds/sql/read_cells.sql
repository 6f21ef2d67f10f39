-- All bronze rows, with every cell read as text, as a whole number, as a real number's text and as a day.
SELECT * EXCLUDE (tokens),
       [coalesce('+' || cell, '') FOR cell IN delivered] AS tie_order,
       [CASE WHEN regexp_full_match(cell, '\s*[+-]?\d+\s*') THEN try_cast(cell AS BIGINT) END
        FOR cell IN texts] AS wholes,
       [CASE WHEN regexp_full_match(cell, '(?i)\s*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan)\s*')
             THEN cell END
        FOR cell IN texts] AS reals,
       [CASE WHEN regexp_full_match(cell, '\d\d/\d\d/\d{4}|\d{4}/\d\d/\d\d|\d{8}')
                  AND NOT regexp_matches(cell, '^0000|/0000')
             THEN try_strptime(cell, ['%m/%d/%Y', '%Y/%m/%d', '%Y%m%d'])::DATE END
        FOR cell IN texts] AS days
FROM (
    SELECT *, [CASE WHEN NOT list_contains(tokens, cell) THEN cell END FOR cell IN delivered] AS texts
    FROM delivered_rows JOIN feed_columns USING (feed)
)

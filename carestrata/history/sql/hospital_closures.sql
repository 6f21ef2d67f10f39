SELECT closure_year, CASE indicator WHEN 'R' THEN 'rural' WHEN 'U' THEN 'urban' ELSE 'unknown' END AS area_type,
       count(*) AS closures, coalesce(sum(beds) FILTER (beds > 0), 0)::BIGINT AS beds_lost
FROM closed_hospitals GROUP BY ALL

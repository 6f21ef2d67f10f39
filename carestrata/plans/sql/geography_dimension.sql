SELECT level AS geography_level, geography_code, name AS geography_name,
       if(level = 'state', name, split_part(name, '-', 1)) AS state_code,
       CASE WHEN level = 'county' AND contains(name, '-') THEN name[instr(name, '-') + 1:] END AS county_name,
       name_count, first_year, last_year
FROM (
    SELECT lower(geography_level) AS level, geography_code,
           first(geography_name ORDER BY load_timestamp DESC, geography_name DESC) AS name,
           count(DISTINCT geography_name) AS name_count,
           min(performance_year) AS first_year, max(performance_year) AS last_year
    FROM clean_medicare
    WHERE lower(geography_level) IN ('state', 'county') AND geography_code IS NOT NULL AND geography_name IS NOT NULL
    GROUP BY ALL
)

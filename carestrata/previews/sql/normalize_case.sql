SELECT upper(provider_number) AS provider_number,
       array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(facility_name, ' ')], ' ')
           AS facility_name,
       array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(city_name, ' ')], ' ') AS city_name,
       upper(COLUMNS('^((?:state|zip|fips|cbsa|provider_category|general)_.*)')) AS '\1',
       COLUMNS('_count$|_date$'), upper(program_termination_code) AS program_termination_code
FROM project_rename

SELECT feed, field_name, count(*) AS raw_rows, count(DISTINCT source_data) AS file_count,
       min(load_timestamp) AS first_loaded, max(load_timestamp) AS last_loaded
FROM (
    SELECT feed, source_data, load_timestamp,
           unnest(if(json_type(document) = 'OBJECT', list_distinct(json_keys(document)), ['(unparsed)'])) AS field_name
    FROM (SELECT *, try_cast(rescued_data AS JSON) AS document FROM delivered_rows WHERE rescued_data IS NOT NULL)
) GROUP BY ALL

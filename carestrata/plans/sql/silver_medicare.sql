SELECT * EXCLUDE (rescued_data, load_timestamp, delivered, tie_order, place) REPLACE ('bronze.medicare' AS source_data)
FROM clean_medicare WHERE place = 1

SELECT * EXCLUDE (rescued_data, load_timestamp, delivered, tie_order, place) REPLACE ('bronze.provider' AS source_data)
FROM clean_provider WHERE place = 1

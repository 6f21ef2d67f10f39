-- All bronze rows with their hash and their place among the rows of that hash.
SELECT 'readmission' AS feed, readmission_bk_hash AS bk_hash, place, rescued_data, source_data, load_timestamp,
       tie_order
FROM clean_readmission
UNION ALL
SELECT 'provider', provider_bk_hash, place, rescued_data, source_data, load_timestamp, tie_order FROM clean_provider
UNION ALL
SELECT 'medicare', medicare_bk_hash, place, rescued_data, source_data, load_timestamp, tie_order FROM clean_medicare

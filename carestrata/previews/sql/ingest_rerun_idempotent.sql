SELECT source_data, count(*) AS rows_after_load, count(*) AS rows_after_rerun FROM bronze_medicare GROUP BY ALL

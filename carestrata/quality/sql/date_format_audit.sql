SELECT feed, column_name,
       CASE WHEN cleared IS NULL THEN 'absent' WHEN calendar_day IS NULL THEN 'unreadable'
            WHEN cleared[3] = '/' THEN 'MM/dd/yyyy' WHEN cleared[5] = '/' THEN 'yyyy/MM/dd'
            ELSE 'yyyyMMdd' END AS date_form,
       count(*) AS raw_rows, min(calendar_day) AS earliest, max(calendar_day) AS latest
FROM single_cells WHERE column_name IN ('start_date', 'end_date', 'crtfctn_dt', 'orgnl_prtcptn_dt') GROUP BY ALL

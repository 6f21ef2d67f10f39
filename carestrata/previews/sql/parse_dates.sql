SELECT delivered[1] AS prvdr_num, delivered[15] AS crtfctn_dt, delivered[16] AS orgnl_prtcptn_dt,
       certification_date, original_participation_date
FROM clean_provider

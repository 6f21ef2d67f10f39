SELECT readmission_bk_hash, row_number() OVER (ORDER BY readmission_bk_hash) AS readmission_sk FROM silver_readmission

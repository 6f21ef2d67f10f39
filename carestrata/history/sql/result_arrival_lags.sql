SELECT *, sum(results) OVER (whole_year ORDER BY lag_months) / sum(results) OVER whole_year AS arrived_share
FROM (
    SELECT year(end_date)::INT AS period_year, date_diff('month', end_date, arrived)::INT AS lag_months,
           count(*) AS results
    FROM (
        SELECT readmission_bk_hash, end_date, make_timestamp(epoch_us(min(load_timestamp)))::DATE AS arrived
        FROM clean_readmission WHERE end_date IS NOT NULL GROUP BY ALL
    ) GROUP BY ALL
)
WINDOW whole_year AS (PARTITION BY period_year)

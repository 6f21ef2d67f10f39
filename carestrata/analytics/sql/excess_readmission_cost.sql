WITH statements AS (
    SELECT *, if(condition_code = 'THA/TKA', 'HIP-KNEE', condition_code) AS code FROM hospital_payments
    WHERE facility_id IS NOT NULL AND performance_year IS NOT NULL AND condition_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY facility_id, performance_year, code ORDER BY reported_at DESC, payment_id DESC) = 1
), excesses AS (
    SELECT facility_id, performance_year, if(condition_code = 'THA/TKA', 'HIP-KNEE', condition_code) AS code,
           number_of_discharges * (predicted_readmission_rate::DOUBLE - expected_readmission_rate::DOUBLE) / 100 AS excess
    FROM silver_readmission
    WHERE facility_id IS NOT NULL AND performance_year IS NOT NULL AND number_of_discharges > 0
      AND isfinite(predicted_readmission_rate) AND predicted_readmission_rate > expected_readmission_rate
      AND expected_readmission_rate > 0
)
SELECT facility_id, performance_year, coalesce(paid, 0) AS payments, dual_share, coalesce(excess, 0) AS excess_readmissions,
       coalesce(priced, 0) AS excess_cost, coalesce(unpriced, 0) AS unpriced_readmissions
FROM (
    SELECT facility_id, performance_year, sum(payment_cents) / 100 AS paid,
           sum(dual_stays) FILTER (plausible) / sum(stays) FILTER (plausible) AS dual_share
    FROM (SELECT *, stays > 0 AND dual_stays BETWEEN 0 AND stays AS plausible FROM statements) GROUP BY ALL
) FULL JOIN (
    SELECT facility_id, performance_year, sum(excess) AS excess, sum(excess * payment_cents / 100 / stays) AS priced,
           sum(excess) FILTER (stays IS NULL) AS unpriced
    FROM excesses
    LEFT JOIN (SELECT * FROM statements WHERE payment_cents > 0 AND stays > 0) USING (facility_id, performance_year, code)
    GROUP BY ALL
) USING (facility_id, performance_year)

SELECT 'readmission' AS feed, readmission_bk_hash AS bk_hash, 'readmissions_in_range' AS rule_name
FROM silver_readmission
WHERE number_of_discharges IS NOT NULL AND number_of_readmissions NOT BETWEEN 0 AND number_of_discharges
UNION ALL
SELECT 'readmission', readmission_bk_hash, 'period_ordered' FROM silver_readmission WHERE start_date >= end_date
UNION ALL
SELECT 'readmission', readmission_bk_hash, 'ratio_matches_rates' FROM silver_readmission
WHERE isfinite(COLUMNS('_ratio$|_rate$'))
  AND abs(excess_readmission_ratio::DOUBLE * expected_readmission_rate - predicted_readmission_rate) > 0.01
UNION ALL
SELECT 'provider', provider_bk_hash, 'beds_in_range' FROM silver_provider
WHERE bed_count IS NOT NULL AND certified_bed_count NOT BETWEEN 0 AND bed_count
UNION ALL
SELECT 'provider', provider_bk_hash, 'dates_ordered' FROM silver_provider
WHERE certification_date < original_participation_date
UNION ALL
SELECT 'medicare', medicare_bk_hash, 'ffs_in_range' FROM silver_medicare
WHERE total_beneficiaries IS NOT NULL AND ffs_beneficiaries_count NOT BETWEEN 0 AND total_beneficiaries
UNION ALL
SELECT 'medicare', medicare_bk_hash, 'sex_shares_add_up' FROM silver_medicare
WHERE isfinite(COLUMNS('male_beneficiary_pct')) AND abs(female_beneficiary_pct + male_beneficiary_pct - 1) > 0.01

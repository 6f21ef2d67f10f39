SELECT performance_year, regexp_replace(name, '_(eligible|beneficiary)_pct', '') AS population_group,
       count(*) AS county_count, sum(share * ffs_beneficiaries_count) AS members,
       sum(acute_readmission_pct * share * ffs_beneficiaries_count) / members AS group_rate,
       sum(acute_readmission_pct * ffs_beneficiaries_count) / sum(ffs_beneficiaries_count) AS overall_rate,
       group_rate / nullif(overall_rate, 0) AS rate_index
FROM county_years
UNPIVOT (share FOR name IN (
    dual_eligible_pct, female_beneficiary_pct, male_beneficiary_pct, white_beneficiary_pct, black_beneficiary_pct,
    hispanic_beneficiary_pct, other_race_beneficiary_pct))
WHERE acute_readmission_pct IS NOT NULL AND ffs_beneficiaries_count > 0 AND share > 0 AND share <= 1
GROUP BY performance_year, name

SELECT provider_number, active.cbsa_urban_rural_ind_std AS indicator, active.bed_count AS beds,
       year(make_timestamp(epoch_us(min(later.valid_from))))::INT AS closure_year
FROM (
    SELECT * FROM provider_history WHERE program_termination_code = '00'
    QUALIFY version_number = max(version_number) OVER (PARTITION BY provider_number)
) active JOIN provider_history later USING (provider_number)
WHERE later.version_number > active.version_number AND later.program_termination_code <> ''
  AND provider_number IN (SELECT provider_number FROM silver_provider WHERE provider_category_code = '01')
GROUP BY ALL

SELECT * FROM extract_condition_code LEFT JOIN condition_names USING (condition_code)

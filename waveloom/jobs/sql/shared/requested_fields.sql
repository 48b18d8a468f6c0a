-- The field name that each requested code has in each year of its scheme.
-- uses: survey_years
SELECT request_name, scheme, survey_year, var_code, var_alias, seq_no, prefix || var_code || suffix AS field_name
FROM variable_requests JOIN survey_years USING (scheme)

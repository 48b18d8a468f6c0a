-- The cells that each request names.
-- uses: cells, requested_fields
SELECT * FROM cells JOIN requested_fields USING (survey_year, field_name)

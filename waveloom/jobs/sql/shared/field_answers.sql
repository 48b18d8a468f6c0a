-- Each field of the usable files with its number of answers.
-- uses: usable_fields, cells
SELECT survey_year, stem, field_name, field.code, label, count(*) FILTER (answered) AS answers
FROM usable_fields AS field LEFT JOIN cells USING (survey_year, stem, field_name) GROUP BY ALL

-- The fields whose label has every term as a whole word, with the code to request and the number of answers.
-- uses: field_answers
SELECT survey_year, stem, field_name, coalesce(code, field_name) AS code, label, answers
FROM field_answers WHERE list_has_all(regexp_extract_all(lower(label), '[\pL\pN]+'), ['home', 'value'])

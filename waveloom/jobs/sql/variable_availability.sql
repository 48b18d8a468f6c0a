-- For every saved request, code and year: how many files have the field, and how many answers they hold.
-- uses: requested_fields, field_answers
SELECT request_name, survey_year, var_code, var_alias, field_name, count(stem)::INT AS file_count,
       min(stem) AS first_stem, coalesce(sum(answers), 0)::BIGINT AS answers
FROM requested_fields LEFT JOIN field_answers USING (survey_year, field_name) GROUP BY ALL

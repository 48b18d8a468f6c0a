-- Every field's blank, malformed, valid and distinct values, with the range and mean of number fields.
-- uses: usable_fields, cells
SELECT survey_year, stem, field_name, count(record_id) - count(cell) AS blank_count,
       count(*) FILTER (malformed) AS malformed_count, count(*) FILTER (answered) AS value_count,
       count(DISTINCT number) + count(DISTINCT cell) FILTER (cells.is_text) AS distinct_count,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM usable_fields LEFT JOIN cells USING (survey_year, stem, field_name) GROUP BY ALL

-- The joined rows of every request and year, before identical rows are merged, with maps from alias to value.
-- uses: joined_lines, winning_cells
WITH answers AS (
    SELECT request_name, lines, map_from_entries(list((var_alias, number))) AS numbers,
           map_from_entries(list((var_alias, cell))) AS texts
    FROM winning_cells GROUP BY request_name, lines
)
SELECT request_name, survey, survey_year, hhid, pn, hhid || pn AS hhidpn, wave, numbers, texts
FROM joined_lines JOIN survey_years USING (survey_year) LEFT JOIN answers USING (request_name, lines)

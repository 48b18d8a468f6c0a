-- The lines of the files that hold a field of the request explore, with a map from alias to its first value.
-- uses: requested_cells
SELECT scheme, level, record_id, survey_year, stem, hhid, pn, map_from_entries(list((var_alias, number))) AS numbers
FROM (
    SELECT scheme, level, record_id, survey_year, stem, hhid, pn, var_alias,
           arg_min(number, seq_no) AS number, count(cell) AS filled
    FROM requested_cells WHERE request_name = 'explore' GROUP BY ALL
)
GROUP BY ALL HAVING hhid IS NOT NULL OR pn IS NOT NULL OR sum(filled) > 0

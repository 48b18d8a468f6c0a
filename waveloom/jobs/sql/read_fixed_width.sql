-- Background variables of 2018 from their one file, under their own names; no rows if the file is unusable.
-- uses: decoded_lines
SELECT hhid, pn, numbers['b028'] AS qb028, texts['b047s'] AS qb047s, numbers['b089m1m'] AS qb089m1m
FROM decoded_lines
WHERE survey_year = 2018 AND stem = 'h18b_r' AND (has_id OR filled && ['b028', 'b047s', 'b089m1m', 'b999'])

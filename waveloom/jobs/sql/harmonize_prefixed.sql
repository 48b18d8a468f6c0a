-- Expectation variables under one name across the years in which each wave puts its own letter before a code.
-- uses: decoded_lines
SELECT record_id, survey_year, hhid, pn, numbers['p014'] AS rpr_lose_job, numbers['p166'] AS rpr_home_value_change,
       numbers['p170'] AS home_value_x_percent_fill_pre_2016, numbers['p197'] AS home_value_x_percent_fill_2016
FROM decoded_lines WHERE section = 'p' AND level = 'r' AND (has_id OR filled && ['p014', 'p166', 'p170', 'p197'])

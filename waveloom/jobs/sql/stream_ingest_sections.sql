-- Decode interview lines as they arrive and append each exactly once to a table divided by wave.
-- uses: decoded_lines
SELECT record_id, hhid, pn, hhidpn, wave, numbers['a500'] AS rmonth_survey, numbers['a501'] AS ryear_survey,
       numbers['a019'] AS age
FROM decoded_lines WHERE section = 'a' AND level = 'r' AND (has_id OR filled && ['a500', 'a501', 'a019'])

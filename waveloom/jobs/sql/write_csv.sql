-- Export the free-text place of schooling with its ids as CSV, and return the rows as read back.
-- uses: decoded_lines
SELECT hhid, pn, wave, texts['b047s'] AS school_place, numbers['b028'] AS hispanic
FROM decoded_lines WHERE section = 'b' AND level = 'r' AND (has_id OR filled && ['b047s', 'b028'])

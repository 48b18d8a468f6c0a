-- The background section of all years stacked. The marital code is text in some years, so it is text in all.
-- uses: decoded_lines
SELECT hhid, pn, wave, numbers['b028'] AS hispanic, numbers['b089m1m'] AS race,
       coalesce(texts['b063'], regexp_replace(numbers['b063']::DECIMAL(30, 10)::VARCHAR, '\.?0*$', '')) AS marital_code
FROM decoded_lines WHERE section = 'b' AND level = 'r' AND (has_id OR filled && ['b028', 'b089m1m', 'b063'])

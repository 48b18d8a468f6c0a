-- People with several lines in one file, which would multiply rows in a join. One variant means pure copies.
-- uses: decoded_lines
SELECT survey_year, stem, hhid, pn, count(*) AS line_count,
       count(DISTINCT regexp_replace(line_text, '[ \t\r\n]+$', '')) AS variants, min(record_id) AS first_record_id
FROM decoded_lines JOIN survey_lines USING (record_id) WHERE hhidpn IS NOT NULL GROUP BY ALL HAVING count(*) > 1

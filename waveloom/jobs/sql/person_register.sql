-- Everyone in the archive under the person key, with their first and last year and their number of lines.
-- uses: decoded_lines
SELECT hhidpn, min(survey_year) AS first_year, max(survey_year) AS last_year, count(*) AS line_count
FROM decoded_lines WHERE hhidpn IS NOT NULL GROUP BY hhidpn

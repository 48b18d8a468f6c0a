-- For each mail year: the core wave that it is tied to, its respondents, and how many of them are in that wave.
-- uses: decoded_lines
SELECT survey_year, wave, count(*) AS people, count(found) AS in_core
FROM (SELECT DISTINCT survey_year, wave, hhidpn FROM decoded_lines WHERE survey = 'mail' AND hhidpn IS NOT NULL)
LEFT JOIN (SELECT DISTINCT wave, hhidpn, true AS found FROM decoded_lines WHERE survey = 'core') USING (wave, hhidpn)
GROUP BY survey_year, wave

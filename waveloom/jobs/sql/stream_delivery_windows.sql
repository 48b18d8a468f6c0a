-- Lines delivered per week (from Monday) and survey year, to notice missing volume and lines without ids.
-- uses: decoded_lines
SELECT date_trunc('week', received_at)::DATE AS week_start, survey_year, count(*) AS line_count,
       count(hhidpn) AS person_lines, count(*) - count(hhid) AS keyless_lines
FROM decoded_lines GROUP BY ALL

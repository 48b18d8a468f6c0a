-- How many members each household has in each core wave, and how many came and went since it was last seen.
-- uses: decoded_lines
WITH rosters AS (
    SELECT hhid, wave, list(DISTINCT pn) AS people
    FROM decoded_lines WHERE survey = 'core' AND hhidpn IS NOT NULL GROUP BY hhid, wave
), steps AS (
    SELECT *, lag(wave) OVER in_order AS previous_wave, lag(people, 1, []) OVER in_order AS earlier
    FROM rosters WINDOW in_order AS (PARTITION BY hhid ORDER BY wave)
)
SELECT hhid, wave, previous_wave, len(people) AS members,
       len(people) - len(list_intersect(people, earlier)) AS joined,
       len(earlier) - len(list_intersect(people, earlier)) AS departed
FROM steps

-- Background answers filled into a person's later waves, each with the wave in which it was given.
-- uses: core_panel
SELECT hhidpn, wave, arg_max(own_origin, wave) OVER so_far AS hispanic,
       max(wave) FILTER (own_origin IS NOT NULL) OVER so_far AS hispanic_wave,
       arg_max(own_race, wave) OVER so_far AS race, max(wave) FILTER (own_race IS NOT NULL) OVER so_far AS race_wave
FROM (
    SELECT hhidpn, wave, min(hispanic) FILTER (hispanic NOT IN (8, 9)) AS own_origin,
           min(race) FILTER (race NOT IN (98, 99)) AS own_race
    FROM core_panel WHERE hhidpn IS NOT NULL GROUP BY hhidpn, wave
)
WINDOW so_far AS (PARTITION BY hhidpn ORDER BY wave)

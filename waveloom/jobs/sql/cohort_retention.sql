-- Each entry cohort in every later wave: interviewed, dead or otherwise lost, and the living who are retained.
-- uses: long_core
SELECT entry_wave, wave, count(*) AS cohort_size, count(*) FILTER (riwstat = 1) AS interviewed,
       count(*) FILTER (riwstat IN (5, 6)) AS dead, count(*) FILTER (coalesce(riwstat NOT IN (1, 5, 6), true)) AS lost,
       interviewed / nullif(cohort_size - dead, 0) AS retention
FROM (SELECT *, min(wave) FILTER (riwstat = 1) OVER (PARTITION BY hhidpn) AS entry_wave FROM long_core)
WHERE wave >= entry_wave GROUP BY entry_wave, wave

-- Household weights scaled to the population's households. Where members disagree, the first one's counts.
-- uses: long_core
SELECT wave, household, raw_weight, raw_weight::DOUBLE * population / sum(raw_weight) OVER (PARTITION BY wave) AS scaled_weight
FROM (SELECT wave, household, arg_min(hwthh, hhidpn) AS raw_weight FROM long_core WHERE hwthh > 0 GROUP BY ALL)
LEFT JOIN (FROM population_totals WHERE margin = 'households' AND category = 0) USING (wave)

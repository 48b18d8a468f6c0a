-- Interview lines whose age differs from the wide release by more than a year: a test of keys and waves.
-- uses: cells, wide_core_panel
SELECT record_id, hhidpn, cells.wave, number AS core_age, ragey_b AS wide_age, number - ragey_b AS gap
FROM cells JOIN wide_core_panel AS wide ON hhidpn = hhid || pn AND wide.wave = cells.wave
WHERE section = 'a' AND level = 'r' AND code = 'a019' AND missing_reason IS NULL AND abs(gap) > 1

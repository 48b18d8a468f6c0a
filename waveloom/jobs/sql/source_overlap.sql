-- Per wave, how the rows of the core panel and of the wide release add up to their inner and outer joins.
-- uses: core_panel, wide_core_panel
SELECT wave, count(core.wave) AS core_rows, count(DISTINCT wide.hhidpn) AS wide_rows,
       count(*) FILTER (core.wave = wide.wave) AS matched_rows,
       count(*) FILTER (hhidpn IS NULL) AS null_key_rows,
       count(core.hhidpn) FILTER (wide.wave IS NULL) AS core_only_rows,
       count(*) FILTER (core.wave IS NULL) AS wide_only_rows, count(*) AS outer_rows
FROM core_panel AS core FULL JOIN wide_core_panel AS wide USING (hhidpn, wave) GROUP BY 1

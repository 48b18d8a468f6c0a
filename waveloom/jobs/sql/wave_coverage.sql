-- The number of non-missing values of every core panel column per wave: the first check after an assembly.
-- uses: core_panel
SELECT wave, count(COLUMNS(* EXCLUDE (wave))) FROM core_panel GROUP BY wave

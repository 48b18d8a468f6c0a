-- The core people and waves that an inner join with the wide release would lose, with the cause.
-- uses: core_panel
WITH known AS (SELECT printf('%09d', hhidpn) AS hhidpn FROM wide_core)
SELECT hhidpn, wave,
       if(left(hhidpn, -3) IN (SELECT left(hhidpn, -3) FROM known), 'person_absent', 'household_absent') AS reason,
       count(*) AS core_rows
FROM core_panel ANTI JOIN known USING (hhidpn) WHERE hhidpn IS NOT NULL AND wave <= 13 GROUP BY hhidpn, wave

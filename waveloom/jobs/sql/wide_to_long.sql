-- Nearly the whole release in long form, with types kept and fixed traits repeated on every wave.
-- uses: long_core
SELECT hhidpn, wave, racohort, ragender, raracem, long_core.* EXCLUDE (hhidpn, person_key, household, wave)
FROM long_core JOIN wide_core USING (hhidpn)

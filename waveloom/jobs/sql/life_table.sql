-- Deaths, hazard and survival by gender and age, for people from their first interview until they die or are lost.
-- uses: long_core
WITH entered AS (
    SELECT *, min(wave) FILTER (riwstat = 1) OVER (PARTITION BY hhidpn) AS entry_wave FROM long_core
), spells AS (
    SELECT hhidpn, entry_wave, min(wave) FILTER (riwstat IN (5, 6) AND wave > entry_wave) AS death_wave,
           coalesce(death_wave, max(wave) FILTER (riwstat IN (1, 4))) AS exit_wave
    FROM entered WHERE entry_wave IS NOT NULL GROUP BY hhidpn, entry_wave
), years AS (
    SELECT hhidpn, death_wave, unnest(generate_series(1991 + 2 * entry_wave, 1990 + 2 * exit_wave)) AS year FROM spells
), ages AS (
    SELECT ragender::INT AS gender, (year - rabyear)::INT AS age, count(*) AS at_risk,
           count(*) FILTER (year = 1990 + 2 * death_wave) AS deaths, deaths / at_risk AS hazard
    FROM years JOIN wide_core USING (hhidpn) WHERE ragender IS NOT NULL AND rabyear IS NOT NULL GROUP BY 1, 2
)
SELECT *, product(1 - hazard) OVER (PARTITION BY gender ORDER BY age) AS survival FROM ages

-- When each person took part in the core survey: first and last wave, spells, and a pattern of ones and zeros.
-- uses: core_panel
WITH spells AS (
    SELECT hhidpn, list(wave) AS waves
    FROM (
        SELECT *, wave - row_number() OVER (PARTITION BY hhidpn ORDER BY wave) AS spell
        FROM (SELECT DISTINCT hhidpn, wave FROM core_panel WHERE hhidpn IS NOT NULL)
    )
    GROUP BY hhidpn, spell
)
SELECT hhidpn, list_min(seen) AS first_wave, list_max(seen) AS last_wave, len(seen)::INT AS wave_count, spell_count,
       longest_spell, array_to_string([if(list_contains(seen, wave), '1', '0') FOR wave IN range(1, 15)], '') AS pattern
FROM (
    SELECT hhidpn, flatten(list(waves)) AS seen, count(*)::INT AS spell_count, max(len(waves))::INT AS longest_spell
    FROM spells GROUP BY hhidpn
)

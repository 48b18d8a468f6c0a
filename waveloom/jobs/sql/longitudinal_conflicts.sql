-- Traits that cannot change but differ from the person's previous answer.
-- uses: cells
WITH answers AS (
    SELECT hhid || pn AS hhidpn, wave, trait, min(if(code = 'a019', survey_year - number, number)) AS value
    FROM cells
    JOIN (VALUES ('a019', 'birth_year'), ('b028', 'hispanic'), ('b089m1m', 'race')) traits (code, trait) USING (code)
    WHERE section IS NOT NULL AND hhid || pn IS NOT NULL AND number IS NOT NULL AND missing_reason IS NULL
    GROUP BY ALL
)
SELECT later.*, earlier.wave AS previous_wave, earlier.value AS previous_value
FROM answers later
ASOF JOIN answers earlier ON later.hhidpn = earlier.hhidpn AND later.trait = earlier.trait AND later.wave > earlier.wave
WHERE abs(later.value - earlier.value) > if(later.trait = 'birth_year', 2, 0)

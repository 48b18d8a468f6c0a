-- Moves between marital states from each wave to the next, with each move's share of those from its state.
-- uses: long_core
WITH states AS (
    SELECT hhidpn, wave, rmstat::INT AS code, coalesce(label_text, rmstat::VARCHAR) AS label
    FROM long_core LEFT JOIN value_labels ON feature = 'rmstat' AND label_code = rmstat WHERE rmstat IS NOT NULL
)
SELECT *, people / sum(people) OVER (PARTITION BY wave, from_code) AS share
FROM (
    SELECT earlier.wave, earlier.code AS from_code, later.code AS to_code, earlier.label AS from_label,
           later.label AS to_label, count(*) AS people
    FROM states AS earlier JOIN states AS later ON later.hhidpn = earlier.hhidpn AND later.wave = earlier.wave + 1
    GROUP BY ALL
)

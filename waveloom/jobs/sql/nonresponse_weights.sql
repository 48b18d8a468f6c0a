-- Weights for following people into the next wave, in which those interviewed again stand in for those lost.
-- uses: long_core
WITH eligible AS (
    SELECT hhidpn, wave, rwtresp::DOUBLE AS weight, next_status = 1 AS responded,
           [wave, ragender, floor(ragey_b / 10), rshlt] AS traits
    FROM (SELECT *, lead(riwstat) OVER (PARTITION BY hhidpn ORDER BY wave) AS next_status FROM long_core)
    JOIN wide_core USING (hhidpn)
    WHERE rwtresp > 0 AND next_status NOT IN (5, 6)
), memberships AS (
    SELECT *, traits[:depth]::VARCHAR AS class, sum(weight) FILTER (responded) OVER (PARTITION BY class) AS responding
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS depth FROM eligible)
), shares AS (
    -- Everyone's weight goes to the finest of their classes that has a respondent.
    SELECT class, sum(weight / responding) AS share
    FROM (FROM memberships WHERE responding > 0 QUALIFY depth = max(depth) OVER (PARTITION BY hhidpn, wave))
    GROUP BY class
)
SELECT hhidpn, wave, weight, 1 / sum(share) AS response_rate, weight * sum(share) AS adjusted_weight
FROM memberships JOIN shares USING (class)
WHERE responded
GROUP BY hhidpn, wave, weight

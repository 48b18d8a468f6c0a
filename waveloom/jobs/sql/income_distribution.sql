-- Exact weighted percentiles and the Gini coefficient of people's household income per wave.
-- uses: long_core
WITH people AS (
    SELECT wave, hitot, rwtresp::DOUBLE AS weight,
           sum(weight) OVER whole AS weight_sum, sum(weight) OVER so_far AS reached,
           (sum(weight * hitot) OVER so_far - weight * hitot / 2) / nullif(sum(weight * hitot) OVER whole, 0) AS lorenz
    FROM long_core WHERE rwtresp > 0 AND hitot IS NOT NULL
    WINDOW whole AS (PARTITION BY wave), so_far AS (PARTITION BY wave ORDER BY hitot, hhidpn)
)
SELECT wave, count(*) AS people,
       min(hitot) FILTER (reached >= 0.1 * weight_sum) AS p10,
       min(hitot) FILTER (reached >= 0.25 * weight_sum) AS p25,
       min(hitot) FILTER (reached >= 0.5 * weight_sum) AS p50,
       min(hitot) FILTER (reached >= 0.75 * weight_sum) AS p75,
       min(hitot) FILTER (reached >= 0.9 * weight_sum) AS p90,
       1 - 2 * sum(lorenz * weight / weight_sum) AS gini
FROM people GROUP BY wave

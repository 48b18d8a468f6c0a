-- The weighted mean household income of people per wave, with a standard error that respects households.
-- uses: long_core
WITH people AS (
    SELECT wave, household, rwtresp::DOUBLE AS weight, hitot, sum(weight) OVER (PARTITION BY wave) AS weight_sum,
           sum(weight * hitot) OVER (PARTITION BY wave) / weight_sum AS mean_income
    FROM long_core WHERE rwtresp > 0 AND hitot IS NOT NULL
)
SELECT wave, sum(members)::BIGINT AS people, count(*) AS households, weight_sum, mean_income,
       sqrt(count(*) / nullif(count(*) - 1, 0) * sum(z * z)) AS std_error
FROM (
    SELECT wave, weight_sum, mean_income, count(*) AS members, sum(weight * (hitot - mean_income)) / weight_sum AS z
    FROM people GROUP BY wave, weight_sum, mean_income, household
)
GROUP BY wave, weight_sum, mean_income

-- Households whose members gave different answers on owning or renting, with the most frequent answer.
-- uses: tenure_lines
SELECT wave, hhid, sum(votes)::BIGINT AS answers, count(*) AS distinct_answers,
       first(answer ORDER BY votes DESC, answer) AS top_answer, max(votes) AS top_count
FROM (SELECT wave, hhid, own_or_rent_home AS answer, count(*) AS votes FROM tenure_lines GROUP BY ALL)
WHERE answer IS NOT NULL GROUP BY wave, hhid HAVING count(*) > 1

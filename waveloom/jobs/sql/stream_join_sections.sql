-- Pairs of a person's interview and expectation lines that arrived at most 90 days apart.
-- uses: decoded_lines
SELECT a.record_id AS a_record_id, p.record_id AS p_record_id, a.hhidpn, wave, a.numbers['a500'] AS rmonth_survey,
       p.numbers['p014'] AS rpr_lose_job
FROM decoded_lines AS a JOIN decoded_lines AS p USING (wave, hhid, pn, level)
WHERE level = 'r' AND a.section = 'a' AND p.section = 'p'
  AND p.received_at BETWEEN a.received_at - INTERVAL 90 DAY AND a.received_at + INTERVAL 90 DAY

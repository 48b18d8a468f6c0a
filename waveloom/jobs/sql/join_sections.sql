-- The interview, health cost and expectation sections side by side, with flags for who is in which.
-- uses: decoded_lines
WITH sections AS (
    SELECT hhid, pn, wave, section, numbers FROM decoded_lines
    WHERE level = 'r' AND (has_id OR filled && ['a500', 'n106', 'p014'])
)
SELECT hhid, pn, wave,
       coalesce(a.numbers['a500'], n.numbers['a500'], p.numbers['a500']) AS rmonth_survey,
       coalesce(a.numbers['n106'], n.numbers['n106'], p.numbers['n106']) AS rhosp_cost_oop,
       coalesce(a.numbers['p014'], n.numbers['p014'], p.numbers['p014']) AS rpr_lose_job,
       a.section IS NOT NULL AS in_a, n.section IS NOT NULL AS in_n, p.section IS NOT NULL AS in_p
FROM (FROM sections WHERE section = 'a') AS a
FULL JOIN (FROM sections WHERE section = 'n') AS n USING (hhid, pn, wave)
FULL JOIN (FROM sections WHERE section = 'p') AS p USING (hhid, pn, wave)

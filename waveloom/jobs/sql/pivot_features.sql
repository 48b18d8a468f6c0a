-- Answers from several sections as one row per person and wave. For each code the first line with a value wins.
-- uses: cells
SELECT hhid || pn AS hhidpn, wave,
       arg_min(number, record_id) FILTER (code = 'a019') AS a019,
       arg_min(number, record_id) FILTER (code = 'c001') AS c001,
       arg_min(number, record_id) FILTER (code = 'c139') AS c139,
       arg_min(number, record_id) FILTER (code = 'n106') AS n106,
       arg_min(number, record_id) FILTER (code = 'lb032_2') AS lb032_2
FROM cells
WHERE section IS NOT NULL AND level = 'r' AND code IN ('a019', 'c001', 'c139', 'n106', 'lb032_2')
  AND number IS NOT NULL AND hhid || pn IS NOT NULL
GROUP BY ALL

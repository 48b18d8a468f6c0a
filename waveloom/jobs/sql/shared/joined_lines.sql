-- The joined rows of every request and year, before identical rows are merged.
-- A row is built up as the list of the lines that it combines, one file at a time.
-- uses: select_files, decoded_lines, requested_cells
WITH RECURSIVE line_facts AS (
    SELECT request_name, record_id, count(cell) > 0 AS has_value,
           count(*) FILTER (var_code IN ('pn_cs', 'pn_fin', 'pn_fam')) = 3 AS has_members
    FROM requested_cells GROUP BY ALL
), chosen AS (
    SELECT * FROM select_files JOIN decoded_lines USING (survey_year, stem)
    LEFT JOIN line_facts USING (request_name, record_id)
    WHERE has_id OR has_value
), keyed AS (
    SELECT request_name, survey_year, hhid, pn, record_id,
           dense_rank() OVER (person ORDER BY stem) AS step, count(DISTINCT stem) OVER person AS steps
    FROM chosen WHERE hhidpn IS NOT NULL
    WINDOW person AS (PARTITION BY request_name, survey_year, hhid, pn)
), chains AS (
    SELECT request_name, survey_year, hhid, pn, step, steps, [record_id] AS lines FROM keyed WHERE step = 1
    UNION ALL
    SELECT request_name, survey_year, hhid, pn, keyed.step, keyed.steps, list_append(lines, record_id)
    FROM chains JOIN keyed USING (request_name, survey_year, hhid, pn) WHERE keyed.step = chains.step + 1
), people AS (
    SELECT request_name, survey_year, hhid, pn, lines FROM chains WHERE step = steps
    UNION ALL
    SELECT request_name, survey_year, hhid, pn, [record_id] FROM chosen WHERE has_pn AND hhidpn IS NULL
), households AS (
    SELECT request_name, survey_year, hhid, list(record_id ORDER BY stem) AS lines
    FROM (
        SELECT * FROM chosen WHERE NOT has_pn AND has_members
        QUALIFY row_number() OVER (PARTITION BY request_name, survey_year, stem, hhid
                                   ORDER BY texts['pn_cs'], texts['pn_fin'], texts['pn_fam'], record_id) = 1
    )
    GROUP BY request_name, survey_year, hhid, if(hhid IS NULL, record_id, NULL)
)
SELECT request_name, survey_year, hhid, pn, list_concat(people.lines, households.lines) AS lines
FROM people FULL JOIN households USING (request_name, survey_year, hhid)

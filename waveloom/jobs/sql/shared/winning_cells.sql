-- The cell that supplies each alias of a joined row: the first answer in its lines, those of person files first.
-- uses: joined_lines, requested_cells
SELECT * FROM (SELECT request_name, lines, unnest(lines) AS record_id FROM joined_lines)
JOIN requested_cells USING (request_name, record_id) WHERE answered
QUALIFY row_number() OVER (PARTITION BY request_name, lines, var_alias ORDER BY has_pn DESC, stem, seq_no) = 1

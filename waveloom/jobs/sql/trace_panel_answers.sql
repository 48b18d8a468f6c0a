-- The line and field behind every answer in the core panel.
-- uses: joined_lines, winning_cells
SELECT DISTINCT joined_lines.hhid, joined_lines.pn, wave, var_alias, record_id, file_path, field_name, cell AS cell_text
FROM joined_lines JOIN winning_cells USING (request_name, lines) JOIN survey_lines USING (record_id)
WHERE request_name = 'batch' AND survey = 'core'

-- The character ranges that a request slices from each file it chooses, ids included, and from how many lines.
-- uses: select_files, layout_fields, requested_fields, line_counts
SELECT survey_year, stem, field_name, if(is_text, 'string', 'double') AS field_type, start_pos, end_pos,
       coalesce(line_count, 0) AS line_count
FROM select_files JOIN layout_fields USING (survey_year, stem)
LEFT JOIN requested_fields USING (request_name, survey_year, field_name)
LEFT JOIN line_counts USING (data_path)
WHERE request_name = 'batch' AND (var_code IS NOT NULL OR field_name IN ('hhid', 'pn'))

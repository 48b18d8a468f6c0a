-- Check every line against its layout, set the bad ones aside, and return them with the reason.
-- uses: cells, usable_fields
WITH checked AS (
    SELECT record_id, count(cell) = 0 AS is_blank, bool_or(field_name IN ('hhid', 'pn') AND cell IS NULL) AS lacks_key,
           arg_min(field_name, field_no) FILTER (malformed) AS bad_field, arg_min(cell, field_no) FILTER (malformed) AS bad_cell
    FROM cells GROUP BY record_id
)
SELECT record_id, file_path,
       CASE WHEN last_pos IS NULL THEN 'unusable_file' WHEN is_blank THEN 'blank' WHEN lacks_key THEN 'missing_key'
            WHEN bad_field IS NOT NULL THEN 'malformed_number'
            WHEN regexp_matches(substr(line_text, last_pos + 1), '[^ \t\r\n]') THEN 'overlong' END AS reason,
       if(reason = 'malformed_number', bad_field, NULL) AS field_name,
       if(reason = 'malformed_number', bad_cell, NULL) AS cell_text
FROM survey_lines LEFT JOIN checked USING (record_id)
LEFT JOIN (SELECT data_path, max(end_pos) AS last_pos FROM usable_fields GROUP BY data_path) ON data_path = file_path
WHERE reason IS NOT NULL

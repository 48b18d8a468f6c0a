-- Every cell of every line of the usable files, blank ones included.
-- uses: usable_fields
WITH sliced AS (
    SELECT record_id, received_at, survey, survey_year, wave, stem, section, level, has_pn,
           field_no, field_name, code, is_text, width,
           nullif(trim(substr(line_text, start_pos, width), ' ' || chr(9) || chr(10) || chr(13)), '') AS cell
    FROM survey_lines JOIN usable_fields ON file_path = data_path
)
SELECT *,
       CASE WHEN NOT is_text AND regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(TRY_CAST(cell AS DOUBLE)) THEN cell::DOUBLE END AS number,
       cell IS NOT NULL AND (is_text OR number IS NOT NULL) AS answered,
       cell IS NOT NULL AND NOT answered AS malformed,
       CASE number WHEN 10 ** width - 1 THEN 'refused' WHEN 10 ** width - 2 THEN 'unknown' END AS missing_reason,
       min(cell) FILTER (field_name = 'hhid') OVER (PARTITION BY record_id) AS hhid,
       min(cell) FILTER (field_name = 'pn') OVER (PARTITION BY record_id) AS pn
FROM sliced

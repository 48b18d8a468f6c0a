-- The files that have data and a valid layout.
-- uses: paired_files, layout_fields
SELECT paired_files.*, bool_or(field_name = 'pn') AS has_pn
FROM paired_files JOIN layout_fields USING (survey_year, stem)
WHERE data_path IS NOT NULL GROUP BY ALL

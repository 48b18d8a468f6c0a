-- The fields of the usable files.
-- uses: usable_files, layout_fields
SELECT * EXCLUDE (file_path) FROM usable_files JOIN layout_fields USING (survey_year, stem)

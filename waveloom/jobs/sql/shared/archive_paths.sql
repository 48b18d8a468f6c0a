-- The listed layout and data paths; strays are left out.
-- uses: survey_years
SELECT file_path, file_text, survey, survey_year, wave,
       regexp_extract(lower(file_path), '([^/]+)\.[a-z]+$', 1) AS stem,
       ends_with(lower(file_path), '.sas') AS is_layout
FROM archive_files
JOIN survey_years
  ON regexp_full_match(lower(file_path), layout_folder || '/[^./]+\.sas|' || data_folder || '/[^./]+\.da')

-- The archive as a table: each layout paired with its data file, with the file's wave and number of lines.
-- uses: paired_files, line_counts
SELECT survey_year, stem, survey, section, level, (survey_year - 1990) / 2 AS raw_wave, wave, layout_path, data_path,
       coalesce(line_count, 0) AS line_count
FROM paired_files LEFT JOIN line_counts USING (data_path)

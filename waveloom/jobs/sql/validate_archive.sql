-- Stray, unpaired, invalid, empty and unlisted files. A year without any usable file is named in a warning.
-- uses: archive_paths, paired_files, layout_fields, line_counts
SELECT data_path AS file_path, problem, coalesce(line_count, 0) AS line_count
FROM (
    SELECT file_path AS data_path, 'stray' AS problem FROM archive_files ANTI JOIN archive_paths USING (file_path)
    UNION ALL SELECT layout_path, 'missing_data' FROM paired_files WHERE data_path IS NULL
    UNION ALL SELECT data_path, 'missing_layout' FROM paired_files WHERE layout_path IS NULL
    UNION ALL SELECT file_path, 'invalid_layout' FROM archive_paths ANTI JOIN layout_fields USING (file_path) WHERE is_layout
    UNION ALL SELECT data_path, 'empty_data' FROM paired_files ANTI JOIN line_counts USING (data_path) WHERE data_path NOTNULL
    UNION ALL SELECT data_path, 'unlisted' FROM line_counts ANTI JOIN archive_files ON file_path = data_path
) LEFT JOIN line_counts USING (data_path)

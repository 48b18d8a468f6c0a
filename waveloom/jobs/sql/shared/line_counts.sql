-- The number of lines of each path that has any.
SELECT file_path AS data_path, count(*) AS line_count FROM survey_lines GROUP BY file_path

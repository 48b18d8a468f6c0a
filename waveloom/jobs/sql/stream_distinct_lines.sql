-- Each file's distinct lines, with any that is delivered again dropped, however much later.
SELECT DISTINCT file_path, shortened AS line_text
FROM (SELECT file_path, regexp_replace(line_text, '[ \t\r\n]+$', '') AS shortened FROM survey_lines)
WHERE shortened <> ''

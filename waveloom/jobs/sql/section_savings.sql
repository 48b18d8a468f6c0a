-- Per year, the usable files and lines that a request's sections select, beside all that there are.
-- uses: usable_files, line_counts, wanted_sections
SELECT survey_year, count(*) AS file_count, count(*) FILTER (wanted) AS selected_files,
       coalesce(sum(lines), 0)::BIGINT AS line_count, coalesce(sum(lines) FILTER (wanted), 0)::BIGINT AS selected_lines
FROM (
    SELECT survey_year, line_count AS lines, section IS NULL OR request_name IS NOT NULL AS wanted
    FROM usable_files LEFT JOIN line_counts USING (data_path)
    LEFT JOIN (FROM wanted_sections WHERE request_name = 'batch') USING (section, level)
)
GROUP BY survey_year

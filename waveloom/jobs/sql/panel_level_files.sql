-- The usable files and lines per year and level that any panel could draw on: those on people and households.
-- uses: usable_files, line_counts
SELECT survey_year, level, count(*) AS file_count, coalesce(sum(line_count), 0)::BIGINT AS line_count
FROM usable_files LEFT JOIN line_counts USING (data_path)
WHERE survey_year < 1996 OR level IN ('r', 'h') GROUP BY survey_year, level

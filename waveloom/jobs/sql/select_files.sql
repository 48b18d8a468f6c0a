-- The usable files that each saved request chooses by name. Pass a study to extend the section rules.
-- uses: usable_files, requested_fields, wanted_sections
SELECT request_name, survey_year, stem, data_path
FROM usable_files AS file
JOIN (SELECT DISTINCT request_name, survey_year FROM requested_fields) AS request USING (survey_year)
WHERE level IS NULL OR (section IS NULL AND level IN ('r', 'h')) OR EXISTS (
    FROM wanted_sections AS wanted
    WHERE wanted.request_name = request.request_name AND wanted.section = file.section AND wanted.level = file.level
)

-- One row per year and stem.
-- uses: archive_paths
SELECT survey, survey_year, wave, stem,
       CASE WHEN survey = 'core' AND survey_year >= 2002 THEN substr(stem, 4, greatest(length(stem) - 5, 0)) END AS section,
       CASE WHEN survey_year >= 1996 THEN right(stem, 1) END AS level,
       min(file_path) FILTER (is_layout) AS layout_path, min(file_path) FILTER (NOT is_layout) AS data_path
FROM archive_paths GROUP BY survey, survey_year, wave, stem

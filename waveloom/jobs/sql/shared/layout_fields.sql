-- The fields of the valid layouts, with the code that each has in its year.
-- uses: archive_paths, survey_years
WITH programs AS (
    SELECT *, regexp_extract(file_text, '(?is)\bINPUT\b([^;]*);(.*)', ['list', 'rest']) AS program
    FROM archive_paths WHERE is_layout
), entries AS (
    SELECT *, unnest(found) AS entry, generate_subscripts(found, 1)::INT AS field_no
    FROM (
        SELECT *, regexp_extract_all(program.list, '[A-Za-z]\w*[\s$]+\d+(\s*-\s*\d+)?') AS found
        FROM programs
        WHERE regexp_full_match(program.list, '(\s+[A-Za-z]\w*(\s*\$\s*|\s+)\d+(\s*-\s*\d+)?)*\s*')
    )
), fields AS (
    SELECT file_path, survey_year, stem, field_no,
           lower(regexp_extract(entry, '^\w+')) AS field_name, contains(entry, '$') AS is_text,
           TRY_CAST(regexp_extract(entry, '[\s$](\d+)', 1) AS INT) AS start_pos,
           TRY_CAST(regexp_extract(entry, '(\d+)$', 1) AS INT) AS end_pos,
           regexp_extract_all(program.rest, '(?i)\b' || field_name || '\s*=\s*"([^"]*)"', 1)[1] AS label
    FROM entries
)
SELECT fields.*, end_pos - start_pos + 1 AS width,
       CASE WHEN field_name NOT IN ('hhid', 'pn')
            THEN regexp_extract_all(field_name, '^' || prefix || '(.*)' || suffix || '$', 1)[1] END AS code
FROM fields JOIN survey_years USING (survey_year)
WHERE file_path IN (
    SELECT file_path FROM fields GROUP BY file_path
    HAVING bool_or(field_name = 'hhid') AND count(DISTINCT field_name) = count(*)
       AND count(*) FILTER (start_pos BETWEEN 1 AND end_pos) = count(*)
)

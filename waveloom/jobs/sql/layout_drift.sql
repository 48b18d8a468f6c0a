-- Variables that appear, vanish, or change type or width between a core layout and that of the wave before.
-- uses: layout_fields
WITH layouts AS (
    SELECT DISTINCT survey_year, stem FROM layout_fields WHERE survey_year >= 2002 AND survey_year % 2 = 0
), pairs AS (
    SELECT later.survey_year, later.stem, min(earlier.stem) AS old_stem
    FROM layouts AS later
    JOIN layouts AS earlier ON earlier.survey_year = later.survey_year - 2 AND earlier.stem[4:] = later.stem[4:]
    GROUP BY ALL
), new_fields AS (
    SELECT survey_year, stem, code, is_text AS new_text, width AS new_width
    FROM pairs JOIN layout_fields USING (survey_year, stem) WHERE code IS NOT NULL
), old_fields AS (
    SELECT pairs.survey_year, pairs.stem, code, is_text AS old_text, width AS old_width
    FROM pairs JOIN layout_fields AS field ON field.survey_year = pairs.survey_year - 2 AND field.stem = old_stem
    WHERE code IS NOT NULL
)
SELECT survey_year, stem, code,
       CASE WHEN old_width IS NULL THEN 'added' WHEN new_width IS NULL THEN 'removed'
            WHEN old_text <> new_text THEN 'type_changed' WHEN old_width <> new_width THEN 'width_changed' END AS change,
       old_width, new_width
FROM new_fields FULL JOIN old_fields USING (survey_year, stem, code) WHERE change IS NOT NULL

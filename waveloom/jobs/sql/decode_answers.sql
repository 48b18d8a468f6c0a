-- The whole archive as one long table of typed answers, for use without layouts. Blank cells give no row.
-- uses: cells
SELECT record_id, field_name, survey_year, stem, hhid, pn, number AS num_value,
       if(is_text OR malformed, cell, NULL) AS text_value, malformed
FROM cells WHERE cell IS NOT NULL AND field_name NOT IN ('hhid', 'pn')

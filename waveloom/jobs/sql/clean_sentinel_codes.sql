-- Requested numbers with codes such as 9999 turned into null and a reason, judged by each field's own width.
-- uses: requested_cells
SELECT record_id, field_name, survey_year, hhid || pn AS hhidpn, var_alias, number AS raw_value,
       if(missing_reason IS NULL, number, NULL) AS clean_value, missing_reason
FROM requested_cells WHERE request_name = 'explore' AND number IS NOT NULL

-- Every line of the usable files, with maps from code to value and the list of codes that are not blank.
-- uses: cells
SELECT record_id, received_at, survey, survey_year, wave, stem, section, level, has_pn, hhid, pn,
       hhid || pn AS hhidpn, hhid IS NOT NULL OR pn IS NOT NULL AS has_id,
       map_from_entries(list((code, number)) FILTER (code IS NOT NULL)) AS numbers,
       map_from_entries(list((code, cell)) FILTER (code IS NOT NULL AND is_text)) AS texts,
       list(code) FILTER (cell IS NOT NULL) AS filled
FROM cells GROUP BY ALL

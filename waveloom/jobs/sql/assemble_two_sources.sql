-- Export the batch request's core panel joined with the race variables of the wide core release.
-- uses: core_panel, wide_cells
SELECT * FROM core_panel FULL JOIN (
    SELECT printf('%09d', hhidpn) AS hhidpn, wave,
           if(cell.feature = 'sracem', coalesce(label_text, value), NULL) AS sracem,
           if(cell.feature = 'raracem', coalesce(label_text, value), NULL) AS raracem
    FROM wide_cells AS cell
    LEFT JOIN value_labels ON value_labels.feature = cell.feature AND label_code::VARCHAR = value
    WHERE cell.feature IN ('sracem', 'raracem')
) USING (hhidpn, wave)

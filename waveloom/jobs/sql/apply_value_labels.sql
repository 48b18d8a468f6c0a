-- The labelled frequency table of every coded column. Codes are counted first and labelled afterwards.
-- uses: wide_cells
SELECT variable, value::INT AS code, coalesce(label_text, value) AS label, count(*) AS people
FROM wide_cells AS cell LEFT JOIN value_labels ON value_labels.feature = cell.feature AND label_code::VARCHAR = value
WHERE cell.feature IN ('ragender', 'raracem', 'riwstat', 'rmstat', 'rshlt', 'sracem') AND value IS NOT NULL
GROUP BY ALL

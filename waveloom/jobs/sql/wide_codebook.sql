-- Every column with its wave, its feature and the number of people who have a value, to help choose patterns.
-- uses: wide_cells
SELECT variable, wave, feature, count(value) AS people FROM wide_cells WHERE source = 'core' GROUP BY ALL
UNION ALL
SELECT 'hhidpn', NULL, 'hhidpn', count(*) FROM wide_core

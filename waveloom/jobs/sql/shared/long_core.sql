-- The wide core release with one row per person and wave.
-- uses: wide_cells
SELECT hhidpn, printf('%09d', hhidpn) AS person_key, hhidpn // 1000 AS household, wave,
       (min(value) FILTER (feature = 'riwstat'))::TINYINT AS riwstat,
       (min(value) FILTER (feature = 'riwend'))::DATE AS riwend,
       (min(value) FILTER (feature = 'rmstat'))::TINYINT AS rmstat,
       (min(value) FILTER (feature = 'ragey_b'))::SMALLINT AS ragey_b,
       (min(value) FILTER (feature = 'rshlt'))::TINYINT AS rshlt,
       (min(value) FILTER (feature = 'rmood'))::TINYINT AS rmood,
       (min(value) FILTER (feature = 'rwtresp'))::FLOAT AS rwtresp,
       (min(value) FILTER (feature = 'hwthh'))::INT AS hwthh,
       (min(value) FILTER (feature = 'hitot'))::DOUBLE AS hitot,
       (min(value) FILTER (feature = 'shhidpn'))::BIGINT AS shhidpn,
       (min(value) FILTER (feature = 'sracem'))::TINYINT AS sracem
FROM wide_cells WHERE source = 'core' AND wave IS NOT NULL GROUP BY hhidpn, wave

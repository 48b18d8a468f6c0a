-- The current wide mail release as a spending panel, with a row for every person in every wave.
-- uses: wide_cells
SELECT printf('%09d', hhidpn) AS hhidpn, wave,
       (min(value) FILTER (feature = 'hctots'))::DOUBLE AS hctots,
       (min(value) FILTER (feature = 'hcdurs'))::DOUBLE AS hcdurs,
       (min(value) FILTER (feature = 'hcndur'))::DOUBLE AS hcndur,
       (min(value) FILTER (feature = 'hctotc'))::DOUBLE AS hctotc
FROM wide_cells WHERE source = 'mail' GROUP BY wide_cells.hhidpn, wave

-- The early years' records with identical ones merged and counted. Records that share a key but differ stay.
-- uses: harmonize_legacy
SELECT * EXCLUDE (record_id, stem), count(*) AS copies FROM harmonize_legacy GROUP BY ALL

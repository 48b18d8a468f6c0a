-- The current wide core release as a labelled panel, with a row for every person in every wave.
-- uses: long_core
SELECT person_key AS hhidpn, wave, coalesce(label_text, rmstat::VARCHAR) AS rmstat, ragey_b::INT AS ragey_b, hitot
FROM long_core LEFT JOIN value_labels ON feature = 'rmstat' AND label_code = long_core.rmstat

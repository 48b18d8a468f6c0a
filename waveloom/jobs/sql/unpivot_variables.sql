-- One row per person and matched column, with the name split into wave and feature.
-- uses: wide_cells
SELECT hhidpn, variable, wave, feature, value FROM wide_cells
WHERE source = 'core' AND regexp_full_match(variable, 'r.*liv.*|r.*iwend|r.*racem|racohort')

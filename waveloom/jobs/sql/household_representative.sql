-- One whole housing line per household and wave: the first by cover-sheet, financial and family respondent.
-- uses: tenure_lines
SELECT wave, hhid, record_id, pn_cs, pn_fin, pn_fam, own_or_rent_home FROM tenure_lines WHERE default_rank = 1

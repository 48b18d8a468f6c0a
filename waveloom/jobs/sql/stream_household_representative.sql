-- Each household's representative housing line, replaced whenever a better one arrives.
-- uses: tenure_lines
SELECT wave, hhid, record_id, pn_cs, pn_fin, pn_fam, own_or_rent_home, lines_seen FROM tenure_lines WHERE default_rank = 1

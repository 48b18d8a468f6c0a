-- Export the core panel joined with both mail sources, leaving the wide core release unread.
-- uses: explore_panel, wide_mail_panel, mail_panel
SELECT coalesce(hhid, mail_hhid) AS hhid, coalesce(pn, mail_pn) AS pn, * EXCLUDE (hhid, pn, mail_hhid, mail_pn)
FROM explore_panel
FULL JOIN wide_mail_panel USING (hhidpn, wave)
FULL JOIN mail_panel AS mail(mail_hhid, mail_pn) USING (hhidpn, wave)

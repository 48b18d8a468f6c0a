-- Export core, wide core, wide mail and mail data as one person-by-wave table.
-- uses: explore_panel, wide_core_panel, wide_mail_panel, mail_panel
SELECT coalesce(hhid, mail_hhid) AS hhid, coalesce(pn, mail_pn) AS pn, * EXCLUDE (hhid, pn, mail_hhid, mail_pn)
FROM explore_panel
FULL JOIN wide_core_panel USING (hhidpn, wave)
FULL JOIN wide_mail_panel USING (hhidpn, wave)
FULL JOIN mail_panel AS mail(mail_hhid, mail_pn) USING (hhidpn, wave)

-- The two wide releases side by side, with flags that say which of them has each person and wave.
-- uses: wide_core_panel, wide_mail_panel
SELECT *, wide_core_panel.wave IS NOT NULL AS in_wide_core, wide_mail_panel.wave IS NOT NULL AS in_wide_mail
FROM wide_core_panel FULL JOIN wide_mail_panel USING (hhidpn, wave)

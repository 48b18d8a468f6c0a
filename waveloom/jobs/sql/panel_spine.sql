-- Every person and wave known to any of the four sources, with a flag for each source.
-- uses: decoded_lines, wide_core_panel, wide_mail_panel
SELECT hhidpn, wave, bool_or(source = 'core') AS in_core, bool_or(source = 'mail') AS in_mail,
       bool_or(source = 'wide_core') AS in_wide_core, bool_or(source = 'wide_mail') AS in_wide_mail
FROM (
    SELECT hhidpn, wave, survey AS source FROM decoded_lines WHERE hhidpn IS NOT NULL
    UNION ALL SELECT hhidpn, wave, 'wide_core' FROM wide_core_panel
    UNION ALL SELECT hhidpn, wave, 'wide_mail' FROM wide_mail_panel
)
GROUP BY hhidpn, wave

-- The mail panel as one row per person, named like a wide release. The lowest of a wave's values is taken.
-- uses: mail_panel
SELECT hhidpn,
       min(rauto_pur_f) FILTER (wave = 5) AS r5auto_pur_f,
       min(rauto_pur_f) FILTER (wave = 6) AS r6auto_pur_f,
       min(rauto_pur_f) FILTER (wave = 7) AS r7auto_pur_f,
       min(rauto_pur_f) FILTER (wave = 8) AS r8auto_pur_f,
       min(rauto_pur_f) FILTER (wave = 9) AS r9auto_pur_f,
       min(rauto_pur_f) FILTER (wave = 10) AS r10auto_pur_f,
       min(rauto_pur_f) FILTER (wave = 11) AS r11auto_pur_f,
       min(rauto_pur_f) FILTER (wave = 12) AS r12auto_pur_f,
       min(rauto_pur_f) FILTER (wave = 13) AS r13auto_pur_f,
       min(rtv_pur_f) FILTER (wave = 5) AS r5tv_pur_f,
       min(rtv_pur_f) FILTER (wave = 6) AS r6tv_pur_f,
       min(rtv_pur_f) FILTER (wave = 7) AS r7tv_pur_f,
       min(rtv_pur_f) FILTER (wave = 8) AS r8tv_pur_f,
       min(rtv_pur_f) FILTER (wave = 9) AS r9tv_pur_f,
       min(rtv_pur_f) FILTER (wave = 10) AS r10tv_pur_f,
       min(rtv_pur_f) FILTER (wave = 11) AS r11tv_pur_f,
       min(rtv_pur_f) FILTER (wave = 12) AS r12tv_pur_f,
       min(rtv_pur_f) FILTER (wave = 13) AS r13tv_pur_f
FROM mail_panel WHERE hhidpn IS NOT NULL GROUP BY hhidpn

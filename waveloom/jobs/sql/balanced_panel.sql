-- The core panel of those who are in every wave, for comparisons that turnover of the sample must not affect.
-- uses: explore_panel
FROM explore_panel
WHERE hhidpn IS NOT NULL
QUALIFY count(DISTINCT wave) OVER (PARTITION BY hhidpn) = count(DISTINCT wave) OVER ()

-- Mean and exact median of the stated odds that home values change, by wave, tenure and question wording.
-- uses: core_panel
SELECT wave, own_or_rent_home, home_value_change_fill, count(*) AS answers, count(DISTINCT hhidpn) AS people,
       avg(rpr_home_value_change) AS mean_odds, median(rpr_home_value_change) AS median_odds
FROM core_panel
WHERE hhidpn IS NOT NULL AND own_or_rent_home IS NOT NULL AND home_value_change_fill IS NOT NULL
  AND rpr_home_value_change BETWEEN 0 AND 100
GROUP BY ALL

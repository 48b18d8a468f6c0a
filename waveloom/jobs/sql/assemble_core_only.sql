-- Export the housing request, which spans several household files, from the core interviews alone.
-- uses: joined_years
SELECT DISTINCT hhid, pn, hhidpn, wave,
       numbers['own_or_rent_home'] AS own_or_rent_home,
       numbers['home_value'] AS home_value,
       numbers['business_income'] AS business_income,
       numbers['second_home'] AS second_home,
       texts['pn_fin'] AS pn_fin, texts['pn_fam'] AS pn_fam, texts['pn_cs'] AS pn_cs
FROM joined_years WHERE request_name = 'housing' AND survey = 'core'

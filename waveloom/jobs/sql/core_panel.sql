-- The core interviews as a panel, with one name per variable and household answers copied to the members.
-- uses: joined_years
SELECT DISTINCT hhid, pn, hhidpn, wave,
       numbers['rmonth_survey'] AS rmonth_survey,
       numbers['ryear_survey'] AS ryear_survey,
       numbers['hispanic'] AS hispanic,
       numbers['type_hispanic'] AS type_hispanic,
       numbers['race'] AS race,
       numbers['home_value_x_percent_fill_2016'] AS home_value_x_percent_fill_2016,
       numbers['home_value_x_percent_fill_pre_2016'] AS home_value_x_percent_fill_pre_2016,
       numbers['rpr_home_value_x_percent'] AS rpr_home_value_x_percent,
       numbers['home_value_change_fill'] AS home_value_change_fill,
       numbers['rpr_home_value_change'] AS rpr_home_value_change,
       numbers['epistemic_home_value'] AS epistemic_home_value,
       numbers['epistemic_assignment'] AS epistemic_assignment,
       numbers['own_or_rent_home'] AS own_or_rent_home,
       texts['pn_fin'] AS pn_fin, texts['pn_fam'] AS pn_fam, texts['pn_cs'] AS pn_cs
FROM joined_years WHERE request_name = 'batch' AND survey = 'core'

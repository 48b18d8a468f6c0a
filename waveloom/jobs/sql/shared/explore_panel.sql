-- The core panel of the request explore.
-- uses: joined_years
SELECT DISTINCT hhid, pn, hhidpn, wave,
       numbers['rmonth_survey'] AS rmonth_survey,
       numbers['ryear_survey'] AS ryear_survey,
       numbers['rpr_lose_job'] AS rpr_lose_job,
       numbers['rrisk_financial'] AS rrisk_financial,
       numbers['rhosp_cost_oop'] AS rhosp_cost_oop
FROM joined_years WHERE request_name = 'explore' AND survey = 'core'

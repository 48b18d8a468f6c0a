-- One core or mail year as a single table of its sections, with nothing deduplicated.
-- uses: joined_years
SELECT hhid, pn, wave,
       numbers['rmonth_survey'] AS rmonth_survey,
       numbers['ryear_survey'] AS ryear_survey,
       numbers['rpr_lose_job'] AS rpr_lose_job,
       numbers['rrisk_financial'] AS rrisk_financial,
       numbers['rhosp_cost_oop'] AS rhosp_cost_oop
FROM joined_years WHERE request_name = 'explore' AND survey_year = 2018

-- The unrelated codes of 1992 to 2000 under common names, through a request's many-to-one crosswalk.
-- uses: harmonized_lines
SELECT record_id, survey_year, stem, hhid, pn,
       numbers['rmonth_survey'] AS rmonth_survey,
       numbers['ryear_survey'] AS ryear_survey,
       numbers['rpr_lose_job'] AS rpr_lose_job
FROM harmonized_lines WHERE scheme = 'legacy'

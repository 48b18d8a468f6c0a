-- A stored core panel with one row per person and wave, in which the latest answer to each variable wins.
-- uses: requested_cells
WITH latest AS (
    SELECT hhid || pn AS hhidpn, wave, var_alias, number FROM requested_cells
    WHERE request_name = 'explore' AND survey = 'core' AND hhidpn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hhidpn, wave, var_alias
                               ORDER BY number IS NULL, received_at DESC, record_id DESC, seq_no) = 1
)
SELECT hhidpn, wave,
       numbers['rmonth_survey'] AS rmonth_survey,
       numbers['ryear_survey'] AS ryear_survey,
       numbers['rpr_lose_job'] AS rpr_lose_job,
       numbers['rrisk_financial'] AS rrisk_financial,
       numbers['rhosp_cost_oop'] AS rhosp_cost_oop
FROM (SELECT hhidpn, wave, map_from_entries(list((var_alias, number))) AS numbers FROM latest GROUP BY hhidpn, wave)

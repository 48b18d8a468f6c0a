-- The mail survey as a panel, each year under the core wave before it.
-- uses: joined_years
SELECT DISTINCT hhid, pn, hhidpn, wave,
       numbers['rauto_pur_f'] AS rauto_pur_f,
       numbers['rrefrig_pur_f'] AS rrefrig_pur_f,
       numbers['rwasherdrier_pur_f'] AS rwasherdrier_pur_f,
       numbers['rdishwasher_pur_f'] AS rdishwasher_pur_f,
       numbers['rtv_pur_f'] AS rtv_pur_f
FROM joined_years WHERE request_name = 'explore' AND survey = 'mail'

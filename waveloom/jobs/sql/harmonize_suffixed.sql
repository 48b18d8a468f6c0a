-- Mail variables under one name across years, whose field names end in the two-digit year.
-- uses: harmonized_lines
SELECT record_id, survey_year, stem, hhid, pn,
       numbers['rauto_pur_f'] AS rauto_pur_f,
       numbers['rrefrig_pur_f'] AS rrefrig_pur_f,
       numbers['rwasherdrier_pur_f'] AS rwasherdrier_pur_f,
       numbers['rdishwasher_pur_f'] AS rdishwasher_pur_f,
       numbers['rtv_pur_f'] AS rtv_pur_f
FROM harmonized_lines WHERE scheme = 'mail' AND level IN ('r', 'h')

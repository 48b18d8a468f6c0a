-- Every interviewed person's line with the household's housing answers. Households without members stay.
-- uses: decoded_lines
SELECT hhid, pn, hhid || pn AS hhidpn, wave, age, own_or_rent_home, home_value, pn_cs, pn_fin, pn_fam
FROM (
    SELECT hhid, pn, wave, numbers['a019'] AS age
    FROM decoded_lines WHERE section = 'a' AND level = 'r' AND (has_id OR filled && ['a019'])
) FULL JOIN (
    SELECT hhid, wave, numbers['h004'] AS own_or_rent_home, numbers['h020'] AS home_value,
           texts['pn_cs'] AS pn_cs, texts['pn_fin'] AS pn_fin, texts['pn_fam'] AS pn_fam
    FROM decoded_lines
    WHERE section = 'h' AND level = 'h' AND list_has_all(map_keys(texts), ['pn_cs', 'pn_fin', 'pn_fam'])
      AND (has_id OR filled && ['h004', 'h020', 'pn_cs', 'pn_fin', 'pn_fam'])
    QUALIFY row_number() OVER (PARTITION BY wave, hhid ORDER BY pn_cs, pn_fin, pn_fam, record_id) = 1
) USING (hhid, wave)

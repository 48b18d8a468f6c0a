-- The housing section's lines that name a household, ranked under both priorities.
-- uses: decoded_lines
SELECT *,
       row_number() OVER (PARTITION BY wave, hhid ORDER BY pn_cs, pn_fin, pn_fam, record_id) AS default_rank,
       row_number() OVER (PARTITION BY wave, hhid ORDER BY pn_fin, pn_fam, pn_cs, record_id) AS financial_rank,
       count(*) OVER (PARTITION BY wave, hhid) AS lines_seen
FROM (
    SELECT wave, hhid, record_id, texts['pn_cs'] AS pn_cs, texts['pn_fin'] AS pn_fin, texts['pn_fam'] AS pn_fam,
           numbers['h004'] AS own_or_rent_home
    FROM decoded_lines WHERE section = 'h' AND level = 'h' AND hhid IS NOT NULL
)

-- A person's age and health beside the spouse's own answers in the same wave, and whether the link is mutual.
-- uses: long_core
SELECT own.hhidpn, own.wave, own.shhidpn AS spouse_hhidpn, own.ragey_b::INT AS age, own.rshlt::INT AS health,
       spouse.ragey_b::INT AS spouse_age, spouse.rshlt::INT AS spouse_health,
       CASE WHEN spouse.hhidpn IS NULL THEN 'absent' WHEN spouse.shhidpn = own.hhidpn THEN 'mutual' ELSE 'one_sided' END AS link
FROM long_core AS own LEFT JOIN long_core AS spouse ON spouse.hhidpn = own.shhidpn AND spouse.wave = own.wave
WHERE own.shhidpn IS NOT NULL

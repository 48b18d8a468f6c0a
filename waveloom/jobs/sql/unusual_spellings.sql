-- Number cells not in plain form, such as 07, 1e1 or NA: what each decodes to, and how often.
-- uses: cells
SELECT cell, number AS num_value, malformed, count(*) AS cells
FROM cells WHERE NOT is_text AND (malformed OR cell = '-0' OR NOT regexp_full_match(cell, '-?(0|[1-9]\d*)(\.\d*[1-9])?'))
GROUP BY ALL

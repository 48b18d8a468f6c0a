-- Household spending from the mail survey against income from the core survey, by wave and income fifth.
-- uses: long_core, wide_mail_panel
WITH households AS (
    SELECT core.wave, core.hhidpn, hitot, hctots
    FROM long_core AS core JOIN wide_mail_panel AS mail ON mail.hhidpn = person_key AND mail.wave = core.wave
    WHERE hitot IS NOT NULL AND hctots IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY core.wave, household ORDER BY core.hhidpn) = 1
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY wave ORDER BY hitot, hhidpn) AS place, count(*) OVER (PARTITION BY wave) AS n
    FROM households
)
SELECT wave, (5 * (place - 1) // n + 1)::INT AS quintile, count(*) AS households, avg(hitot) AS mean_income,
       avg(hctots) AS mean_spending, sum(hctots) / nullif(sum(hitot), 0) AS spending_ratio
FROM ranked GROUP BY ALL

-- Run the four-source assembly in two sittings and summarize the export per wave.
-- uses: assemble_four_sources
SELECT wave, count(*) AS row_count, count(DISTINCT hhidpn) AS people, count(*) - count(hhidpn) AS null_keys,
       count(rmonth_survey) AS with_month, count(hitot) AS with_income, count(hctots) AS with_spending,
       count(rauto_pur_f) AS with_car
FROM assemble_four_sources GROUP BY wave

-- Interviews per wave and calendar year. waves_late is above 0 where fieldwork ran past the wave's own year.
-- uses: long_core
SELECT wave, year(riwend)::INT AS interview_year, count(*) AS interviews, (interview_year - 1990) / 2 - wave AS waves_late
FROM long_core WHERE riwend IS NOT NULL GROUP BY wave, interview_year

-- How far the answers under each alias move from one survey year to the next, on a scale from 0 to 1.
-- uses: clean_sentinel_codes
WITH answers AS (
    SELECT var_alias, survey_year AS answer_year, clean_value FROM clean_sentinel_codes WHERE clean_value IS NOT NULL
), pairs AS (
    SELECT var_alias, answer_year AS survey_year, lag(answer_year) OVER in_order AS previous_year,
           count(*) AS answers, lag(count(*)) OVER in_order AS previous_answers
    FROM answers GROUP BY var_alias, answer_year
    WINDOW in_order AS (PARTITION BY var_alias ORDER BY answer_year)
), gaps AS (
    SELECT pairs.*,
           count(*) FILTER (answer_year = survey_year) OVER at_or_below / pairs.answers
           - count(*) FILTER (answer_year = previous_year) OVER at_or_below / previous_answers AS gap
    FROM pairs JOIN answers USING (var_alias)
    WHERE previous_year IS NOT NULL AND answer_year IN (survey_year, previous_year)
    WINDOW at_or_below AS (PARTITION BY var_alias, survey_year ORDER BY clean_value)
)
SELECT var_alias, survey_year, previous_year, answers, previous_answers, max(abs(gap)) AS distance
FROM gaps GROUP BY ALL

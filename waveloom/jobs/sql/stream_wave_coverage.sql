-- Running counts of cells, answers and malformed cells per survey year and requested variable.
-- uses: requested_cells
SELECT survey_year, var_alias, count(*) AS cells, count(*) FILTER (answered) AS answers,
       count(*) FILTER (malformed) AS malformed
FROM requested_cells WHERE request_name = 'explore' GROUP BY survey_year, var_alias

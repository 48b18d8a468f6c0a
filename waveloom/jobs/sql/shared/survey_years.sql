-- Each survey year with its folders and the affixes of its field names.
SELECT 'core' AS survey, y::INT AS survey_year, ((y - 1990) // 2)::INT AS wave,
       if(y < 2002, 'legacy', 'core') AS scheme,
       if(y < 2002, '', substr('hjklmnopq', (y - 2000) // 2, 1)) AS prefix, '' AS suffix,
       'core/h' || right(y::VARCHAR, 2) || 'sas' AS layout_folder,
       'core/h' || right(y::VARCHAR, 2) || 'da' AS data_folder
FROM range(1992, 2019, 2) AS years(y)
UNION ALL
SELECT 'mail', y::INT, ((y - 1990) // 2)::INT, 'mail', '', '_' || right(y::VARCHAR, 2),
       'mail/mail' || CASE y WHEN 2001 THEN '01' WHEN 2009 THEN '2009/sas' ELSE y::VARCHAR END,
       'mail/mail' || CASE y WHEN 2001 THEN '01' WHEN 2009 THEN '2009/data' ELSE y::VARCHAR END
FROM range(2001, 2018, 2) AS years(y)

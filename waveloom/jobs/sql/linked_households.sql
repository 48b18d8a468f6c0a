-- Clusters of people tied by a household or by spouse links in any wave: independent units for errors and splits.
-- uses: long_core
WITH RECURSIVE ties AS (
    SELECT DISTINCT household AS a, shhidpn // 1000 AS b FROM long_core WHERE shhidpn IN (SELECT hhidpn FROM wide_core)
), reach AS (
    SELECT DISTINCT hhidpn // 1000 AS household, hhidpn // 1000 AS reached FROM wide_core
    UNION
    SELECT household, b FROM reach JOIN (SELECT a, b FROM ties UNION SELECT b, a FROM ties) ON a = reached
)
SELECT hhidpn, min(hhidpn) OVER tied AS cluster_id, count(*) OVER tied AS cluster_people,
       count(DISTINCT household) OVER tied AS cluster_households
FROM wide_core JOIN (SELECT household, min(reached) AS lowest FROM reach GROUP BY household) ON household = hhidpn // 1000
WINDOW tied AS (PARTITION BY lowest)

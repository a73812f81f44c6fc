-- Players listed two or more times in a season's rosters.
SELECT gsis_id, season, count(*) AS entries,
       list_sort(list_distinct(list(team) FILTER (WHERE team IS NOT NULL))) AS teams
FROM rosters WHERE gsis_id IS NOT NULL
GROUP BY gsis_id, season HAVING count(*) >= 2

-- Per offence, season and down: plays, pass rate and mean yards.
WITH p AS (
  SELECT posteam, season, CASE WHEN isnan(down) THEN NULL ELSE down END AS down, pass, rush,
         special, season_type,
         CASE WHEN isnan(yards_gained) THEN NULL ELSE yards_gained END AS yards_gained
  FROM plays)
SELECT posteam AS team, season, down, count(*) AS plays,
       count(*) FILTER (WHERE pass = 1) / count(*) AS pass_rate, avg(yards_gained) AS mean_yards
FROM p
WHERE season_type = 'REG' AND special = 0 AND posteam IS NOT NULL AND down IS NOT NULL
  AND (pass = 1 OR rush = 1)
GROUP BY posteam, season, down

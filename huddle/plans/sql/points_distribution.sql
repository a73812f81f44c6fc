-- uses: player_game_kpis
-- Histogram (bin width 5) of weekly points per season and position.
WITH t AS (
  SELECT player_id, season, week, position, sum(fantasy_points_ppr) AS total
  FROM player_game_kpis WHERE player_id IS NOT NULL
  GROUP BY player_id, season, week, position)
SELECT season, position AS grp, CAST(floor(round(total, 9) / 5) * 5 AS DOUBLE) AS bin_start,
       count(*) AS totals
FROM t GROUP BY ALL

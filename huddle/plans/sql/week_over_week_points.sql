-- uses: player_game_kpis
-- Weekly points beside the previous week played, with the change.
WITH w AS (
  SELECT player_id, season, week, sum(fantasy_points_ppr) AS points FROM player_game_kpis
  WHERE player_id IS NOT NULL GROUP BY player_id, season, week)
SELECT player_id, season, week, points,
       lag(week) OVER (PARTITION BY player_id, season ORDER BY week) AS prev_week,
       lag(points) OVER (PARTITION BY player_id, season ORDER BY week) AS prev_points,
       points - lag(points) OVER (PARTITION BY player_id, season ORDER BY week) AS change
FROM w

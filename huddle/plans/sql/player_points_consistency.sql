-- uses: player_game_kpis
-- Spread of each player's weekly points over a season.
WITH w AS (
  SELECT player_id, season, week, sum(fantasy_points_ppr) AS points FROM player_game_kpis
  WHERE player_id IS NOT NULL GROUP BY player_id, season, week)
SELECT player_id, season, count(*) AS weeks, avg(points) AS mean_points,
       stddev_samp(points) AS stddev_points,
       avg(CASE WHEN round(points, 9) >= 10 THEN 1.0 ELSE 0.0 END) AS share_10_plus,
       min(points) AS worst_week, max(points) AS best_week
FROM w GROUP BY player_id, season

-- uses: player_game_kpis
-- Rank within (season, week, position) by weekly points.
WITH w AS (
  SELECT season, week, position, player_id, sum(fantasy_points_ppr) AS points
  FROM player_game_kpis WHERE player_id IS NOT NULL
  GROUP BY season, week, position, player_id)
SELECT *, CAST(rank() OVER (PARTITION BY season, week, position ORDER BY round(points, 9) DESC) AS INTEGER)
          AS rank
FROM w

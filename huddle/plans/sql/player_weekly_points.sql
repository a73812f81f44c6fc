-- uses: player_game_kpis
-- Weekly points of the top scorer (ties to the smaller id).
WITH top AS (
  SELECT player_id FROM player_game_kpis WHERE player_id IS NOT NULL GROUP BY player_id
  ORDER BY sum(fantasy_points_ppr) DESC, player_id LIMIT 1)
SELECT season, week, sum(fantasy_points_ppr) AS points, count(DISTINCT game_id) AS games
FROM player_game_kpis WHERE player_id = (SELECT player_id FROM top)
GROUP BY season, week

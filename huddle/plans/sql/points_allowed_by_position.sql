-- uses: player_game_kpis
-- Points each defence allowed to each position per season.
SELECT season, opp_team, position, sum(fantasy_points_ppr) AS points,
       count(DISTINCT game_id) AS games,
       sum(fantasy_points_ppr) / count(DISTINCT game_id) AS points_per_game
FROM player_game_kpis WHERE opp_team IS NOT NULL
GROUP BY season, opp_team, position

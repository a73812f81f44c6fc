-- uses: player_game_kpis
-- Per player and season: games, points, targets and mean target share.
SELECT player_id, season, count(DISTINCT game_id) AS games,
       sum(fantasy_points_ppr) AS total_points, sum(game_targets) AS targets,
       avg(rec_target_share) AS mean_target_share
FROM player_game_kpis WHERE player_id IS NOT NULL GROUP BY player_id, season

-- uses: player_game_kpis
-- Season totals per player.
SELECT player_id, season, count(DISTINCT game_id) AS games,
       sum(fantasy_points_ppr) AS fantasy_points, sum(game_rec_yards) AS rec_yards,
       sum(game_rush_yards) AS rush_yards, sum(game_pass_yards) AS pass_yards,
       sum(game_targets) AS targets, sum(game_recs) AS receptions
FROM player_game_kpis WHERE player_id IS NOT NULL GROUP BY player_id, season

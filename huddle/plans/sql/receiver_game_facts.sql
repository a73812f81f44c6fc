-- uses: player_receiving_games
-- Receiving lines with season-average yards and share of the team's targets.
SELECT game_id, player_id, player_name, team, season, week, game_rec_yards, game_rec_tds,
       game_recs, game_targets,
       avg(coalesce(game_rec_yards, 0)) OVER (PARTITION BY player_id, season)
         AS season_avg_rec_yards,
       sum(game_targets) OVER (PARTITION BY game_id, team) AS team_targets,
       game_targets / sum(game_targets) OVER (PARTITION BY game_id, team) AS target_share
FROM player_receiving_games

-- uses: player_rushing_games, player_receiving_games, player_passing_games, team_game_stats
-- The player fact table: role lines joined, roster position, opponent, shares and PPR points.
WITH uc AS (
  SELECT u.game_id AS u_game_id, u.player_id AS u_player_id, u.player_name AS u_player_name,
         u.team AS u_team, u.season AS u_season, u.week AS u_week,
         c.game_id AS c_game_id, c.player_id AS c_player_id, c.player_name AS c_player_name,
         c.team AS c_team, c.season AS c_season, c.week AS c_week,
         u.game_rush_tds, u.game_rush_yards, u.game_rush_attempts, u.avg_play_rush_epa,
         u.rush_fumbles_lost, c.game_rec_yards, c.game_rec_tds, c.game_recs, c.game_targets,
         c.avg_play_rec_epa, c.avg_play_rec_yac_epa, c.rec_fumbles_lost
  FROM player_rushing_games u
  FULL OUTER JOIN player_receiving_games c
    ON u.game_id = c.game_id AND u.player_id = c.player_id),
j AS (
  SELECT coalesce(u_player_name, s.player_name, c_player_name) AS player_name,
         coalesce(u_player_id, s.player_id, c_player_id) AS player_id,
         coalesce(u_game_id, s.game_id, c_game_id) AS game_id,
         coalesce(u_team, s.team, c_team) AS team,
         coalesce(u_season, s.season, c_season) AS season,
         coalesce(u_week, s.week, c_week) AS week,
         game_rush_tds, game_rush_yards, game_rush_attempts, avg_play_rush_epa,
         rush_fumbles_lost, game_rec_yards, game_rec_tds, game_recs, game_targets,
         avg_play_rec_epa, avg_play_rec_yac_epa, rec_fumbles_lost,
         s.game_pass_yards, s.game_pass_tds, s.game_pass_attempts, s.game_pass_completions,
         s.avg_pass_play_epa, s.avg_air_epa, s.avg_cpoe, s.game_ints, s.pass_fumbles_lost
  FROM uc FULL OUTER JOIN player_passing_games s
    ON uc.u_game_id = s.game_id AND uc.u_player_id = s.player_id)
SELECT coalesce(j.game_pass_yards, 0) / 25 + coalesce(j.game_pass_tds, 0) * 4
         + coalesce(j.game_ints, 0) * -2 + coalesce(j.game_rush_tds, 0) * 6
         + coalesce(j.game_rush_yards, 0) / 10 + coalesce(j.game_recs, 0)
         + coalesce(j.game_rec_yards, 0) / 10 + coalesce(j.game_rec_tds, 0) * 6
         + coalesce(j.rec_fumbles_lost, 0) * -2 + coalesce(j.pass_fumbles_lost, 0) * -2
         + coalesce(j.rush_fumbles_lost, 0) * -2 AS fantasy_points_ppr,
       j.player_name, j.player_id, j.game_id, j.team, j.season, j.week,
       j.game_rush_tds, j.game_rush_yards, j.game_rush_attempts, j.avg_play_rush_epa,
       j.rush_fumbles_lost, j.game_rec_yards, j.game_rec_tds, j.game_recs, j.game_targets,
       j.avg_play_rec_epa, j.avg_play_rec_yac_epa, j.rec_fumbles_lost,
       j.game_pass_yards, j.game_pass_tds, j.game_pass_attempts, j.game_pass_completions,
       j.avg_pass_play_epa, j.avg_air_epa, j.avg_cpoe, j.game_ints, j.pass_fumbles_lost,
       r.position, t.opp_team,
       CASE WHEN t.team_pass_attempts = 0 THEN NULL
            ELSE j.game_targets / t.team_pass_attempts END AS rec_target_share,
       CASE WHEN t.team_rush_attempts = 0 THEN NULL
            ELSE j.game_rush_attempts / t.team_rush_attempts END AS rush_attempt_share
FROM j
LEFT JOIN rosters r ON j.player_id = r.gsis_id AND j.season = r.season
LEFT JOIN team_game_stats t ON j.game_id = t.game_id AND j.team = t.team

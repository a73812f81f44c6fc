-- Own and opponent offence per team and regular-season game.
WITH p AS (
  SELECT game_id, posteam AS team, defteam AS opp_team, season, week,
         sum((CASE WHEN isnan(pass_attempt) THEN NULL ELSE pass_attempt END)) AS team_pass_attempts,
         count(td_player_id) AS team_pass_tds,
         sum((CASE WHEN isnan(complete_pass) THEN NULL ELSE complete_pass END)) AS team_pass_completions,
         sum((CASE WHEN isnan(passing_yards) THEN NULL ELSE passing_yards END)) AS team_passing_yards,
         sum((CASE WHEN isnan(interception) THEN NULL ELSE interception END)) AS team_ints,
         avg((CASE WHEN isnan(epa) THEN NULL ELSE epa END)) AS team_passing_epa_play
  FROM plays WHERE season_type = 'REG' AND special = 0 AND pass = 1
  GROUP BY game_id, posteam, defteam, season, week),
r AS (
  SELECT game_id, posteam AS team,
         sum((CASE WHEN isnan(rush) THEN NULL ELSE rush END)) AS rush_attempts,
         count(td_player_id) AS rush_tds,
         sum((CASE WHEN isnan(rushing_yards) THEN NULL ELSE rushing_yards END)) AS rushing_yards,
         avg((CASE WHEN isnan(epa) THEN NULL ELSE epa END)) AS rushing_epa_play
  FROM plays WHERE season_type = 'REG' AND special = 0 AND rush = 1 AND posteam IS NOT NULL
  GROUP BY game_id, posteam, defteam),
f AS (
  SELECT game_id, posteam AS team,
         sum((CASE WHEN isnan(fumble) THEN NULL ELSE fumble END)) AS fumbles,
         sum((CASE WHEN isnan(fumble_lost) THEN NULL ELSE fumble_lost END)) AS fumbles_lost
  FROM plays WHERE season_type = 'REG' AND posteam IS NOT NULL
  GROUP BY game_id, posteam, defteam),
k AS (
  SELECT game_id, posteam AS team,
         sum((CASE WHEN isnan(sack) THEN NULL ELSE sack END)) AS sacked,
         sum((CASE WHEN isnan(qb_hit) THEN NULL ELSE qb_hit END)) AS qb_hits
  FROM plays WHERE season_type = 'REG' AND posteam IS NOT NULL
  GROUP BY game_id, posteam, defteam)
SELECT p.team_pass_attempts, p.team_pass_tds, p.team_pass_completions, p.team_passing_yards,
       p.team_ints, p.team_passing_epa_play, p.team, p.opp_team, p.game_id, p.season, p.week,
       op.team_pass_attempts AS opp_team_pass_attempts, op.team_pass_tds AS opp_team_pass_tds,
       op.team_pass_completions AS opp_team_pass_completions,
       op.team_passing_yards AS opp_team_passing_yards, op.team_ints AS opp_team_ints,
       op.team_passing_epa_play AS opp_team_passing_epa_play,
       tr.rush_attempts AS team_rush_attempts, tr.rush_tds AS team_rush_tds,
       tr.rushing_yards AS team_rushing_yards, tr.rushing_epa_play AS team_rushing_epa_play,
       orr.rush_attempts AS opp_team_rush_attempts, orr.rush_tds AS opp_team_rush_tds,
       orr.rushing_yards AS opp_team_rushing_yards,
       orr.rushing_epa_play AS opp_team_rushing_epa_play,
       tf.fumbles AS team_fumbles, tf.fumbles_lost AS team_fumbles_lost,
       tk.sacked AS team_sacked, tk.qb_hits AS team_qb_hit,
       ok.sacked AS opp_team_sacked, ok.qb_hits AS opp_team_qb_hit
FROM p
LEFT JOIN p op ON p.game_id = op.game_id AND p.opp_team = op.team
LEFT JOIN r tr ON p.game_id = tr.game_id AND p.team = tr.team
LEFT JOIN r orr ON p.game_id = orr.game_id AND p.opp_team = orr.team
LEFT JOIN f tf ON p.game_id = tf.game_id AND p.team = tf.team
LEFT JOIN k tk ON p.game_id = tk.game_id AND p.team = tk.team
LEFT JOIN k ok ON p.game_id = ok.game_id AND p.opp_team = ok.team

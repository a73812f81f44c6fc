-- Offensive passing per team and regular-season game, special teams excluded.
SELECT game_id, posteam AS team, defteam AS opp_team, season, week,
       sum((CASE WHEN isnan(pass_attempt) THEN NULL ELSE pass_attempt END)) AS team_pass_attempts,
       count(td_player_id) AS team_pass_tds,
       sum((CASE WHEN isnan(complete_pass) THEN NULL ELSE complete_pass END)) AS team_pass_completions,
       sum((CASE WHEN isnan(passing_yards) THEN NULL ELSE passing_yards END)) AS team_passing_yards,
       sum((CASE WHEN isnan(interception) THEN NULL ELSE interception END)) AS team_ints,
       avg((CASE WHEN isnan(epa) THEN NULL ELSE epa END)) AS team_passing_epa_play
FROM plays
WHERE season_type = 'REG' AND special = 0 AND pass = 1
GROUP BY game_id, posteam, defteam, season, week

-- Passing line per passer and regular-season game.
SELECT game_id, passer_player_id AS player_id, passer_player_name AS player_name,
       posteam AS team, season, week,
       sum((CASE WHEN isnan(passing_yards) THEN NULL ELSE passing_yards END)) AS game_pass_yards,
       count(td_player_id) AS game_pass_tds,
       count(*) AS game_pass_attempts,
       sum((CASE WHEN isnan(complete_pass) THEN NULL ELSE complete_pass END)) AS game_pass_completions,
       sum((CASE WHEN isnan(interception) THEN NULL ELSE interception END)) AS game_ints,
       avg((CASE WHEN isnan(epa) THEN NULL ELSE epa END)) AS avg_pass_play_epa,
       avg((CASE WHEN isnan(air_epa) THEN NULL ELSE air_epa END)) AS avg_air_epa,
       avg((CASE WHEN isnan(cpoe) THEN NULL ELSE cpoe END)) AS avg_cpoe,
       sum((CASE WHEN isnan(fumble_lost) THEN NULL ELSE fumble_lost END)) AS pass_fumbles_lost
FROM plays
WHERE season_type = 'REG' AND passer_player_id IS NOT NULL AND pass = 1
GROUP BY game_id, passer_player_id, passer_player_name, posteam, season, week

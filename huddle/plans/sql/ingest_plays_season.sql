-- The latest season of plays as loaded into the lake (NaN cleared).
SELECT game_id, CASE WHEN isnan(play_id) THEN NULL ELSE play_id END AS play_id, old_game_id,
       season, week, season_type, game_date, stadium_id, posteam, defteam, play_type, "desc",
       weather, CASE WHEN isnan(yards_gained) THEN NULL ELSE yards_gained END AS yards_gained,
       CASE WHEN isnan(epa) THEN NULL ELSE epa END AS epa,
       CASE WHEN isnan(cpoe) THEN NULL ELSE cpoe END AS cpoe, passer_player_id,
       passer_player_name, CASE WHEN isnan(pass) THEN NULL ELSE pass END AS pass,
       CASE WHEN isnan(drive) THEN NULL ELSE drive END AS drive,
       CASE WHEN isnan(goal_to_go) THEN NULL ELSE goal_to_go END AS goal_to_go, loaded_at
FROM plays WHERE season = (SELECT max(season) FROM plays) AND season >= 1999

-- Staged plays: NaN cleared, drive as DRIVE decimal, goal_to_go truncated, game timestamp.
SELECT game_id, (CASE WHEN isnan(play_id) THEN NULL ELSE play_id END) AS play_id, old_game_id,
       season, week, season_type, game_date, stadium_id, posteam, defteam, play_type, "desc",
       weather, (CASE WHEN isnan(yards_gained) THEN NULL ELSE yards_gained END) AS yards_gained,
       (CASE WHEN isnan(epa) THEN NULL ELSE epa END) AS epa,
       (CASE WHEN isnan(cpoe) THEN NULL ELSE cpoe END) AS cpoe,
       passer_player_id, passer_player_name, (CASE WHEN isnan(pass) THEN NULL ELSE pass END) AS pass,
       loaded_at,
       CAST(CASE WHEN isnan(drive) THEN NULL ELSE drive END AS DECIMAL(38, 9)) AS "DRIVE",
       CAST(trunc(CASE WHEN isnan(goal_to_go) THEN NULL ELSE goal_to_go END) AS BIGINT) AS goal_to_go,
       CAST(strptime(game_date, '%Y-%m-%d') AS TIMESTAMP) AS game_timestamp
FROM plays

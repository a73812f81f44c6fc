-- Red-zone targets, carries, pass attempts and touchdowns per player and regular-season game.
WITH p AS (
  SELECT * FROM plays
  WHERE season_type = 'REG' AND (CASE WHEN isnan(yardline_100) THEN NULL ELSE yardline_100 END) <= 20),
r AS (
  SELECT 'receiver' AS role, game_id, receiver_player_id AS player_id,
         receiver_player_name AS player_name, posteam AS team, season, week, td_player_id
  FROM p WHERE receiver_player_id IS NOT NULL AND pass = 1
  UNION ALL
  SELECT 'rusher', game_id, rusher_player_id, rusher_player_name, posteam, season, week,
         td_player_id
  FROM p WHERE rusher_player_id IS NOT NULL AND rush = 1
  UNION ALL
  SELECT 'passer', game_id, passer_player_id, passer_player_name, posteam, season, week,
         td_player_id
  FROM p WHERE passer_player_id IS NOT NULL AND pass = 1)
SELECT game_id, player_id, player_name, team, season, week,
       count(*) FILTER (WHERE role = 'receiver') AS rz_targets,
       count(*) FILTER (WHERE role = 'rusher') AS rz_carries,
       count(*) FILTER (WHERE role = 'passer') AS rz_pass_attempts,
       count(*) FILTER (WHERE role <> 'passer' AND td_player_id = player_id) AS rz_touchdowns
FROM r GROUP BY game_id, player_id, player_name, team, season, week

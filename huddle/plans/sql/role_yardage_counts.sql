-- Per role, player and game (no week): plays with a yardage value and the yards.
WITH r AS (
  SELECT 'receiver' AS role, game_id, receiver_player_id AS player_id,
         receiver_player_name AS player_name, posteam AS team, season,
         CASE WHEN isnan(receiving_yards) THEN NULL ELSE receiving_yards END AS y
  FROM plays WHERE season_type = 'REG' AND receiver_player_id IS NOT NULL AND pass = 1
  UNION ALL
  SELECT 'rusher', game_id, rusher_player_id, rusher_player_name, posteam, season,
         CASE WHEN isnan(rushing_yards) THEN NULL ELSE rushing_yards END
  FROM plays WHERE season_type = 'REG' AND rusher_player_id IS NOT NULL AND rush = 1
  UNION ALL
  SELECT 'passer', game_id, passer_player_id, passer_player_name, posteam, season,
         CASE WHEN isnan(passing_yards) THEN NULL ELSE passing_yards END
  FROM plays WHERE season_type = 'REG' AND passer_player_id IS NOT NULL AND pass = 1)
SELECT role, game_id, player_id, player_name, team, season, count(y) AS plays_with_yards,
       sum(y) AS yards
FROM r GROUP BY role, game_id, player_id, player_name, team, season

-- Rushing line per rusher and regular-season game.
SELECT game_id, rusher_player_id AS player_id, rusher_player_name AS player_name,
       posteam AS team, season, week,
       count(td_player_id) AS game_rush_tds,
       sum((CASE WHEN isnan(rushing_yards) THEN NULL ELSE rushing_yards END)) AS game_rush_yards,
       count(*) AS game_rush_attempts,
       avg((CASE WHEN isnan(epa) THEN NULL ELSE epa END)) AS avg_play_rush_epa,
       sum((CASE WHEN isnan(fumble_lost) THEN NULL ELSE fumble_lost END)) AS rush_fumbles_lost
FROM plays
WHERE season_type = 'REG' AND rusher_player_id IS NOT NULL AND rush = 1
GROUP BY game_id, rusher_player_id, rusher_player_name, posteam, season, week

-- Receiving line per receiver and regular-season game.
SELECT game_id, receiver_player_id AS player_id, receiver_player_name AS player_name,
       posteam AS team, season, week,
       sum((CASE WHEN isnan(receiving_yards) THEN NULL ELSE receiving_yards END)) AS game_rec_yards,
       count(td_player_id) AS game_rec_tds,
       sum((CASE WHEN isnan(complete_pass) THEN NULL ELSE complete_pass END)) AS game_recs,
       count(*) AS game_targets,
       avg((CASE WHEN isnan(epa) THEN NULL ELSE epa END)) AS avg_play_rec_epa,
       avg((CASE WHEN isnan(yac_epa) THEN NULL ELSE yac_epa END)) AS avg_play_rec_yac_epa,
       sum((CASE WHEN isnan(fumble_lost) THEN NULL ELSE fumble_lost END)) AS rec_fumbles_lost
FROM plays
WHERE season_type = 'REG' AND receiver_player_id IS NOT NULL AND pass = 1
GROUP BY game_id, receiver_player_id, receiver_player_name, posteam, season, week

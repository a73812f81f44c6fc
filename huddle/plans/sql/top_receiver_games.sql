-- uses: player_receiving_games
-- The 20 biggest receiving games by yards.
SELECT CAST(row_number() OVER (ORDER BY game_rec_yards DESC NULLS LAST, game_id, player_id,
         player_name, team ASC NULLS LAST, season, week) AS INTEGER) AS rank,
       game_id, player_id, player_name, team, season, week, game_rec_yards, game_rec_tds,
       game_recs, game_targets, avg_play_rec_epa, avg_play_rec_yac_epa, rec_fumbles_lost
FROM player_receiving_games
ORDER BY rank LIMIT 20

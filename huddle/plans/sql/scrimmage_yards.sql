-- uses: player_rushing_games, player_receiving_games
-- Rushing line, receiving yards and total scrimmage yards per player and game.
SELECT coalesce(u.player_name, c.player_name) AS player_name,
       coalesce(u.player_id, c.player_id) AS player_id,
       coalesce(u.game_id, c.game_id) AS game_id, coalesce(u.team, c.team) AS team,
       coalesce(u.season, c.season) AS season, u.game_rush_tds, u.game_rush_yards,
       u.game_rush_attempts, u.avg_play_rush_epa, c.game_rec_yards,
       u.game_rush_yards + c.game_rec_yards AS total_yards
FROM player_rushing_games u
FULL OUTER JOIN player_receiving_games c ON u.game_id = c.game_id AND u.player_id = c.player_id

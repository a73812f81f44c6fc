-- uses: team_game_stats
-- The team game table after the whole feed has streamed in.
SELECT * FROM team_game_stats

-- uses: player_game_kpis
-- Fact rows of the latest regular season.
SELECT * FROM player_game_kpis
WHERE season = (SELECT max(season) FROM plays WHERE season_type = 'REG')

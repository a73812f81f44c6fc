-- Each game once with its season and week, over all season types.
SELECT DISTINCT game_id, season, week FROM plays

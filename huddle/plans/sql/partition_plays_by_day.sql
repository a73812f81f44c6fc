-- uses: stage_plays
-- Staged plays with their game day.
SELECT *, CAST(strptime(game_date, '%Y-%m-%d') AS DATE) AS game_day FROM stage_plays

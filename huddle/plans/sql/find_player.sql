-- uses: player_game_kpis
-- Ids and names whose lower-cased name contains 'ar'.
SELECT DISTINCT player_id, player_name FROM player_game_kpis
WHERE contains(lower(player_name), 'ar')

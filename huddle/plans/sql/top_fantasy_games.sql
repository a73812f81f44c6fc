-- uses: player_game_kpis
-- The 20 highest-scoring player games.
SELECT CAST(row_number() OVER (ORDER BY fantasy_points_ppr DESC, game_id ASC NULLS LAST,
         player_id ASC NULLS LAST, player_name ASC NULLS LAST, position ASC NULLS LAST,
         team ASC NULLS LAST, season ASC NULLS LAST, week ASC NULLS LAST) AS INTEGER) AS rank,
       fantasy_points_ppr, player_name, player_id, game_id, team, season, week, position
FROM player_game_kpis
ORDER BY rank LIMIT 20

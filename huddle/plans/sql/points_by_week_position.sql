-- uses: player_game_kpis
-- Points per season, week and position, plus whole-season rows.
SELECT season, week, position, false AS season_total, sum(fantasy_points_ppr) AS points
FROM player_game_kpis GROUP BY season, week, position
UNION ALL
SELECT season, NULL, position, true, sum(fantasy_points_ppr)
FROM player_game_kpis GROUP BY season, position

-- The latest season of schedules as loaded into the lake (NaN cleared).
SELECT game_id, season, game_type, week, gameday, weekday, gametime, old_game_id, away_team,
       CASE WHEN isnan(away_score) THEN NULL ELSE away_score END AS away_score, home_team,
       CASE WHEN isnan(home_score) THEN NULL ELSE home_score END AS home_score, location,
       CASE WHEN isnan(result) THEN NULL ELSE result END AS result,
       CASE WHEN isnan(total) THEN NULL ELSE total END AS total,
       CASE WHEN isnan(overtime) THEN NULL ELSE overtime END AS overtime,
       CASE WHEN isnan(div_game) THEN NULL ELSE div_game END AS div_game, roof, surface,
       stadium_id, stadium, away_coach, home_coach,
       CASE WHEN isnan(spread_line) THEN NULL ELSE spread_line END AS spread_line
FROM schedules WHERE season = (SELECT max(season) FROM schedules) AND season >= 1999

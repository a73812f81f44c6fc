-- Offensive rushing per team and regular-season game, special teams excluded.
SELECT game_id, posteam AS team, defteam AS opp_team,
       sum((CASE WHEN isnan(rush) THEN NULL ELSE rush END)) AS team_rush_attempts,
       count(td_player_id) AS team_rush_tds,
       sum((CASE WHEN isnan(rushing_yards) THEN NULL ELSE rushing_yards END)) AS team_rushing_yards,
       avg((CASE WHEN isnan(epa) THEN NULL ELSE epa END)) AS team_rushing_epa_play
FROM plays
WHERE season_type = 'REG' AND special = 0 AND rush = 1 AND posteam IS NOT NULL
GROUP BY game_id, posteam, defteam

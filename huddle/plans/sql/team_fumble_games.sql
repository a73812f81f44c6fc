-- Fumbles and fumbles lost by the team with the ball per regular-season game.
SELECT game_id, posteam AS team, defteam AS opp_team,
       sum((CASE WHEN isnan(fumble) THEN NULL ELSE fumble END)) AS team_fumbles,
       sum((CASE WHEN isnan(fumble_lost) THEN NULL ELSE fumble_lost END)) AS team_fumbles_lost
FROM plays
WHERE season_type = 'REG' AND posteam IS NOT NULL
GROUP BY game_id, posteam, defteam

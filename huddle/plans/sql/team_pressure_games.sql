-- Sacks and quarterback hits suffered by each offence per regular-season game.
SELECT game_id, posteam AS team, defteam AS opp_team,
       sum((CASE WHEN isnan(sack) THEN NULL ELSE sack END)) AS team_sacked,
       sum((CASE WHEN isnan(qb_hit) THEN NULL ELSE qb_hit END)) AS team_qb_hits
FROM plays
WHERE season_type = 'REG' AND posteam IS NOT NULL
GROUP BY game_id, posteam, defteam

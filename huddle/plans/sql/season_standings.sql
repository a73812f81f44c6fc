-- Regular-season standings from the published scores.
WITH g AS (
  SELECT DISTINCT * FROM schedules),
r AS (
  SELECT season, home_team AS team, home_score AS own, away_score AS opp FROM g
  WHERE game_type = 'REG' AND NOT isnan(home_score) AND NOT isnan(away_score)
  UNION ALL
  SELECT season, away_team, away_score, home_score FROM g
  WHERE game_type = 'REG' AND NOT isnan(home_score) AND NOT isnan(away_score))
SELECT season, team, count(*) AS games, count(*) FILTER (WHERE own > opp) AS wins,
       count(*) FILTER (WHERE own < opp) AS losses, count(*) FILTER (WHERE own = opp) AS ties,
       sum(own) AS points_for, sum(opp) AS points_against,
       (count(*) FILTER (WHERE own > opp) + count(*) FILTER (WHERE own = opp) / 2) / count(*)
         AS win_pct
FROM r GROUP BY season, team

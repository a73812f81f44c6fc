-- What each defence did and allowed per regular-season game, over the latest version of each play.
WITH latest AS (
  SELECT DISTINCT ON (game_id, play_id) * FROM plays
  ORDER BY game_id, play_id, loaded_at DESC, COLUMNS(*) DESC NULLS LAST),
reg AS (SELECT * FROM latest WHERE season_type = 'REG'),
allowed AS (
  SELECT game_id, season, week, team, max(points) FILTER (WHERE NOT isnan(points)) AS points_allowed
  FROM (SELECT game_id, season, week, home_team AS team, total_away_score AS points FROM reg
        UNION ALL SELECT game_id, season, week, away_team, total_home_score FROM reg) GROUP BY ALL)
SELECT r.game_id, r.season, r.week, r.defteam AS team,
       coalesce(sum(sack) FILTER (WHERE NOT isnan(sack)), 0) AS sacks,
       coalesce(sum(qb_hit) FILTER (WHERE NOT isnan(qb_hit)), 0) AS qb_hits,
       coalesce(sum(interception) FILTER (WHERE NOT isnan(interception)), 0) AS interceptions,
       coalesce(sum(fumble_lost) FILTER (WHERE NOT isnan(fumble_lost)), 0) AS fumbles_recovered,
       count(*) FILTER (WHERE td_team = r.defteam) AS defensive_tds,
       any_value(a.points_allowed) AS points_allowed
FROM reg r LEFT JOIN allowed a
  ON a.game_id = r.game_id AND a.season = r.season AND a.week = r.week AND a.team = r.defteam
WHERE r.defteam IS NOT NULL GROUP BY r.game_id, r.season, r.week, r.defteam

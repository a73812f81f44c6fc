-- Per venue: games, plays, mean combined points, roof and surface.
WITH g AS (
  SELECT game_id,
         max(CASE WHEN isnan(total_home_score) THEN NULL ELSE total_home_score END)
         + max(CASE WHEN isnan(total_away_score) THEN NULL ELSE total_away_score END) AS points
  FROM plays GROUP BY game_id),
s AS (
  SELECT stadium_id, count(DISTINCT game_id) AS games, count(*) AS plays FROM plays
  GROUP BY stadium_id),
m AS (
  SELECT stadium_id, avg(points) AS mean_points
  FROM (SELECT DISTINCT p.stadium_id, p.game_id FROM plays p) x JOIN g USING (game_id)
  GROUP BY stadium_id)
SELECT s.stadium_id, v.stadium, v.roof, v.surface, s.games, s.plays, m.mean_points
FROM s LEFT JOIN m USING (stadium_id) LEFT JOIN venues v USING (stadium_id)

-- Scheduled games whose published score disagrees with their plays.
WITH s AS (SELECT DISTINCT * FROM schedules),
v AS (
  SELECT game_id, count(*) AS versions,
         max(CASE WHEN isnan(home_score) THEN NULL ELSE home_score END) AS home_score,
         max(CASE WHEN isnan(away_score) THEN NULL ELSE away_score END) AS away_score
  FROM s GROUP BY game_id),
p AS (
  SELECT game_id,
         max(CASE WHEN isnan(total_home_score) THEN NULL ELSE total_home_score END) AS plays_home,
         max(CASE WHEN isnan(total_away_score) THEN NULL ELSE total_away_score END) AS plays_away
  FROM plays GROUP BY game_id),
j AS (
  SELECT v.game_id, v.versions, v.home_score, v.away_score, p.plays_home, p.plays_away,
         p.game_id IS NOT NULL AS has_plays,
         CASE WHEN v.versions >= 2 THEN 'duplicate_versions'
              WHEN p.game_id IS NULL THEN 'no_plays'
              WHEN v.home_score IS NULL OR v.away_score IS NULL THEN 'no_score'
              WHEN v.home_score IS DISTINCT FROM p.plays_home
                OR v.away_score IS DISTINCT FROM p.plays_away THEN 'mismatch' END AS issue
  FROM v LEFT JOIN p ON v.game_id = p.game_id)
SELECT game_id,
       CASE WHEN versions >= 2 THEN NULL ELSE home_score END AS home_score,
       CASE WHEN versions >= 2 THEN NULL ELSE away_score END AS away_score,
       plays_home, plays_away, issue
FROM j WHERE issue IS NOT NULL

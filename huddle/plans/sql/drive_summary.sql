-- Per (game, drive, team with the ball): plays, yards, touchdowns, first and last play.
WITH p AS (
  SELECT game_id, CASE WHEN isnan(drive) THEN NULL ELSE drive END AS drive, posteam,
         CASE WHEN isnan(yards_gained) THEN NULL ELSE yards_gained END AS yards_gained,
         touchdown, td_team, CASE WHEN isnan(play_id) THEN NULL ELSE play_id END AS play_id
  FROM plays)
SELECT game_id, drive, posteam AS team, count(*) AS plays, sum(yards_gained) AS yards,
       count(*) FILTER (WHERE touchdown = 1 AND td_team = posteam) AS touchdowns,
       min(play_id) AS first_play_id, max(play_id) AS last_play_id
FROM p WHERE drive IS NOT NULL AND posteam IS NOT NULL
GROUP BY game_id, drive, posteam

-- Kicks, punts and returns per player and regular-season game, over the latest version of plays and credits.
WITH latest AS (
  SELECT DISTINCT ON (game_id, play_id) * FROM plays
  ORDER BY game_id, play_id, loaded_at DESC, COLUMNS(*) DESC NULLS LAST),
credits AS (
  SELECT DISTINCT ON (game_id, play_id) * FROM play_credits
  ORDER BY game_id, play_id, loaded_at DESC, COLUMNS(*) DESC NULLS LAST),
both_feeds AS (
  SELECT l.*, c.* EXCLUDE (game_id, play_id, old_game_id, season, loaded_at, kick_distance, return_yards),
         CASE WHEN NOT isnan(kick_distance) THEN kick_distance END AS kicked,
         CASE WHEN NOT isnan(return_yards) THEN return_yards END AS returned
  FROM latest l JOIN credits c ON l.game_id = c.game_id AND l.play_id = c.play_id WHERE season_type = 'REG'),
players AS (
  SELECT DISTINCT game_id, season, week, unnest([kicker_player_id, punter_player_id, kickoff_returner_player_id,
                                                 punt_returner_player_id]) AS player_id FROM both_feeds)
SELECT p.game_id, p.season, p.week, p.player_id,
       count(field_goal_result) FILTER (WHERE kicker_player_id = player_id) AS fg_attempts,
       count(*) FILTER (WHERE kicker_player_id = player_id AND field_goal_result = 'made') AS fg_made,
       max(kicked) FILTER (WHERE kicker_player_id = player_id AND field_goal_result = 'made') AS longest_fg,
       count(extra_point_result) FILTER (WHERE kicker_player_id = player_id) AS xp_attempts,
       count(*) FILTER (WHERE kicker_player_id = player_id AND extra_point_result = 'good') AS xp_made,
       count(*) FILTER (WHERE kicker_player_id = player_id AND play_type = 'kickoff') AS kickoffs,
       count(*) FILTER (WHERE punter_player_id = player_id) AS punts,
       coalesce(sum(kicked) FILTER (WHERE punter_player_id = player_id), 0) AS punt_yards,
       count(*) FILTER (WHERE kickoff_returner_player_id = player_id) AS kickoff_returns,
       coalesce(sum(returned) FILTER (WHERE kickoff_returner_player_id = player_id), 0) AS kickoff_return_yards,
       count(*) FILTER (WHERE punt_returner_player_id = player_id) AS punt_returns,
       coalesce(sum(returned) FILTER (WHERE punt_returner_player_id = player_id), 0) AS punt_return_yards,
       count(*) FILTER (WHERE td_player_id = player_id
                        AND player_id IN (kickoff_returner_player_id, punt_returner_player_id)) AS return_tds
FROM players p JOIN both_feeds b ON b.game_id = p.game_id AND b.season = p.season AND b.week = p.week
WHERE player_id IS NOT NULL GROUP BY p.game_id, p.season, p.week, p.player_id

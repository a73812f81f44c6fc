-- Plays, games and late rows per UTC hour of play time.
WITH p AS (
  SELECT game_id, loaded_at, try_cast(time_of_day AS TIMESTAMPTZ) AS ts FROM plays)
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, count(*) AS plays,
       count(DISTINCT game_id) AS games,
       count(*) FILTER (WHERE loaded_at > ts + INTERVAL 48 HOUR) AS late_rows
FROM p WHERE ts IS NOT NULL GROUP BY ALL

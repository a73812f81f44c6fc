-- Games with rows delivered more than 48 hours after game day, midnight UTC.
WITH d AS (
  SELECT game_id, season,
         (epoch_us(loaded_at) - epoch_us(CAST(strptime(game_date, '%Y-%m-%d') AS TIMESTAMP)))
           / 3600000000.0 AS delay
  FROM plays)
SELECT game_id, max(season) AS season, count(*) AS late_rows, max(delay) AS max_delay_hours
FROM d WHERE delay > 48 GROUP BY game_id

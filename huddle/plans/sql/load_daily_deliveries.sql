-- What each day's delivery of plays changed, had the deliveries come in day by day.
WITH rows_by_day AS (
  SELECT game_id, play_id, (loaded_at AT TIME ZONE 'UTC')::DATE AS load_day, count(*) AS rows FROM plays GROUP BY ALL),
marked AS (
  SELECT *, load_day = min(load_day) OVER (PARTITION BY game_id, play_id) AS is_new FROM rows_by_day),
days AS (
  SELECT load_day, sum(rows)::BIGINT AS rows, count(*) FILTER (is_new) AS new_plays,
         count(*) FILTER (NOT is_new) AS replaced_plays
  FROM marked GROUP BY ALL)
SELECT *, (sum(new_plays) OVER (ORDER BY load_day))::BIGINT AS stored_plays FROM days

-- Receivers with at least 1% of a season's regular-season targets (exact counts).
WITH t AS (
  SELECT season, receiver_player_id, count(*) AS t FROM plays
  WHERE season_type = 'REG' AND pass = 1 AND receiver_player_id IS NOT NULL
  GROUP BY season, receiver_player_id),
s AS (SELECT season, sum(t) AS season_targets FROM t GROUP BY season)
SELECT t.season, receiver_player_id, CAST(t AS DOUBLE) AS est_targets,
       CAST(season_targets AS BIGINT) AS season_targets
FROM t JOIN s USING (season) WHERE t >= 0.01 * season_targets

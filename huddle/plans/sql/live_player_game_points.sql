-- PPR credits per player and game once every play has streamed in.
WITH p AS (
  SELECT game_id, row_number() OVER () AS rid,
         CASE WHEN pass = 1 THEN passer_player_id END AS passer,
         CASE WHEN rush = 1 THEN rusher_player_id END AS rusher,
         CASE WHEN pass = 1 THEN receiver_player_id END AS receiver,
         CASE WHEN td_player_id IS NOT NULL THEN 1.0 ELSE 0.0 END AS td,
         coalesce(CASE WHEN isnan(passing_yards) THEN NULL ELSE passing_yards END, 0) AS py,
         coalesce(CASE WHEN isnan(rushing_yards) THEN NULL ELSE rushing_yards END, 0) AS ry,
         coalesce(CASE WHEN isnan(receiving_yards) THEN NULL ELSE receiving_yards END, 0) AS cy,
         coalesce(CASE WHEN isnan(complete_pass) THEN NULL ELSE complete_pass END, 0) AS cp,
         coalesce(CASE WHEN isnan(interception) THEN NULL ELSE interception END, 0) AS ints,
         coalesce(CASE WHEN isnan(fumble_lost) THEN NULL ELSE fumble_lost END, 0) AS fl
  FROM plays WHERE season_type = 'REG'),
c AS (
  SELECT game_id, rid, passer AS player_id, py / 25 + td * 4 - 2 * ints - 2 * fl AS pts
  FROM p WHERE passer IS NOT NULL
  UNION ALL
  SELECT game_id, rid, rusher, ry / 10 + td * 6 - 2 * fl FROM p WHERE rusher IS NOT NULL
  UNION ALL
  SELECT game_id, rid, receiver, cy / 10 + cp + td * 6 - 2 * fl FROM p WHERE receiver IS NOT NULL)
SELECT game_id, player_id, sum(pts) AS points, count(DISTINCT rid) AS plays
FROM c GROUP BY game_id, player_id

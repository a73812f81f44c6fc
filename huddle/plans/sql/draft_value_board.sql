-- uses: player_directory
WITH latest AS (
  SELECT DISTINCT ON (game_id, play_id) * FROM plays
  ORDER BY game_id, play_id, loaded_at DESC, COLUMNS(*) DESC NULLS LAST),
p AS (
  SELECT * REPLACE (coalesce(nullif(passing_yards, 'nan'), 0) AS passing_yards,
                    coalesce(nullif(rushing_yards, 'nan'), 0) AS rushing_yards,
                    coalesce(nullif(receiving_yards, 'nan'), 0) AS receiving_yards,
                    coalesce(nullif(complete_pass, 'nan'), 0) AS complete_pass,
                    coalesce(nullif(interception, 'nan'), 0) AS interception,
                    coalesce(nullif(fumble_lost, 'nan'), 0) AS fumble_lost),
         (td_player_id IS NOT NULL)::INT AS td
  FROM latest WHERE season_type = 'REG'),
credits AS (
  SELECT season, game_id, posteam, passer_player_id AS player_id,
         passing_yards / 25 + 4 * td - 2 * interception - 2 * fumble_lost AS points FROM p WHERE pass = 1
  UNION ALL SELECT season, game_id, posteam, rusher_player_id, rushing_yards / 10 + 6 * td - 2 * fumble_lost
  FROM p WHERE rush = 1
  UNION ALL SELECT season, game_id, posteam, receiver_player_id,
         receiving_yards / 10 + complete_pass + 6 * td - 2 * fumble_lost FROM p WHERE pass = 1),
scores AS (
  SELECT c.season, c.player_id, d.full_name, d.position, count(DISTINCT game_id) AS games, round(sum(points), 2) AS points,
         CASE d.position WHEN 'QB' THEN 13 WHEN 'RB' THEN 25 WHEN 'WR' THEN 25 ELSE 13 END AS free_rank
  FROM credits c JOIN player_directory d ON d.gsis_id = c.player_id
  WHERE d.position IN ('QB', 'RB', 'WR', 'TE') GROUP BY ALL),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY season, position ORDER BY points DESC) AS place FROM scores),
free AS (SELECT season, position, points AS free_points FROM placed WHERE place = free_rank),
valued AS (
  SELECT s.*, round(points - coalesce(free_points, 0), 2) AS value
  FROM scores s LEFT JOIN free f ON f.season = s.season AND f.position = s.position)
SELECT season, player_id, full_name, position, games, points, value,
       rank() OVER (PARTITION BY season ORDER BY value DESC)::INT AS rank
FROM valued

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
lines AS (
  SELECT season, posteam AS team, game_id, player_id, round(sum(points), 2) AS points
  FROM credits WHERE posteam IS NOT NULL AND player_id IS NOT NULL GROUP BY ALL)
SELECT a.season, a.team, a.player_id AS player_a, b.player_id AS player_b, count(*) AS games,
       CASE WHEN min(a.points) < max(a.points) AND min(b.points) < max(b.points) THEN corr(a.points, b.points) END AS pearson
FROM lines a JOIN lines b ON a.season = b.season AND a.team = b.team AND a.game_id = b.game_id AND a.player_id < b.player_id
GROUP BY ALL

-- Defensive line per player and regular-season game, over the latest version of plays and credits.
WITH latest AS (
  SELECT DISTINCT ON (game_id, play_id) * FROM plays
  ORDER BY game_id, play_id, loaded_at DESC, COLUMNS(*) DESC NULLS LAST),
credits AS (
  SELECT DISTINCT ON (game_id, play_id) * FROM play_credits
  ORDER BY game_id, play_id, loaded_at DESC, COLUMNS(*) DESC NULLS LAST),
named AS (
  SELECT game_id, play_id, solo_tackle_1_player_id AS player_id, 1.0 AS solo, 0.0 AS assist, 0.0 AS sack, 0.0 AS hit FROM credits UNION ALL
  SELECT game_id, play_id, solo_tackle_2_player_id AS player_id, 1.0 AS solo, 0.0 AS assist, 0.0 AS sack, 0.0 AS hit FROM credits UNION ALL
  SELECT game_id, play_id, assist_tackle_1_player_id AS player_id, 0.0 AS solo, 1.0 AS assist, 0.0 AS sack, 0.0 AS hit FROM credits UNION ALL
  SELECT game_id, play_id, assist_tackle_2_player_id AS player_id, 0.0 AS solo, 1.0 AS assist, 0.0 AS sack, 0.0 AS hit FROM credits UNION ALL
  SELECT game_id, play_id, sack_player_id AS player_id, 0.0 AS solo, 0.0 AS assist, 1.0 AS sack, 0.0 AS hit FROM credits UNION ALL
  SELECT game_id, play_id, half_sack_1_player_id AS player_id, 0.0 AS solo, 0.0 AS assist, 0.5 AS sack, 0.0 AS hit FROM credits UNION ALL
  SELECT game_id, play_id, half_sack_2_player_id AS player_id, 0.0 AS solo, 0.0 AS assist, 0.5 AS sack, 0.0 AS hit FROM credits UNION ALL
  SELECT game_id, play_id, qb_hit_1_player_id AS player_id, 0.0 AS solo, 0.0 AS assist, 0.0 AS sack, 1.0 AS hit FROM credits UNION ALL
  SELECT game_id, play_id, qb_hit_2_player_id AS player_id, 0.0 AS solo, 0.0 AS assist, 0.0 AS sack, 1.0 AS hit FROM credits)
SELECT l.game_id, l.season, l.week, player_id, sum(solo)::BIGINT AS solo_tackles, sum(assist)::BIGINT AS assist_tackles,
       sum(n.sack)::DOUBLE AS sacks, sum(hit)::BIGINT AS qb_hits, sum(caught)::BIGINT AS interceptions
FROM (SELECT *, 0 AS caught FROM named
      UNION ALL SELECT game_id, play_id, interception_player_id, 0, 0, 0, 0, 1 FROM latest) n
JOIN latest l ON l.game_id = n.game_id AND l.play_id = n.play_id
WHERE l.season_type = 'REG' AND player_id IS NOT NULL GROUP BY ALL

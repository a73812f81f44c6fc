-- Score, last play and play count per game once every play has streamed in.
SELECT game_id, max(home_team) AS home_team, max(away_team) AS away_team,
       max(CASE WHEN isnan(total_home_score) THEN NULL ELSE total_home_score END) AS home_score,
       max(CASE WHEN isnan(total_away_score) THEN NULL ELSE total_away_score END) AS away_score,
       max(CASE WHEN isnan(play_id) THEN NULL ELSE play_id END) AS last_play_id,
       count(*) AS plays, max(loaded_at) AS last_loaded_at
FROM plays GROUP BY game_id

-- How each team's points came about per regular-season game, over the latest version of each play.
WITH latest AS (
  SELECT DISTINCT ON (game_id, play_id) * FROM plays
  ORDER BY game_id, play_id, loaded_at DESC, COLUMNS(*) DESC NULLS LAST),
sides AS (
  SELECT home_team AS team, total_home_score AS score, * FROM latest WHERE season_type = 'REG'
  UNION ALL
  SELECT away_team, total_away_score, * FROM latest WHERE season_type = 'REG' AND home_team <> away_team)
SELECT game_id, season, week, team,
       count(*) FILTER (WHERE td_team = team AND pass_touchdown = 1) AS pass_tds,
       count(*) FILTER (WHERE td_team = team AND rush_touchdown = 1) AS rush_tds,
       count(*) FILTER (WHERE td_team = team AND pass_touchdown IS DISTINCT FROM 1
                        AND rush_touchdown IS DISTINCT FROM 1) AS other_tds,
       count(field_goal_result) FILTER (WHERE posteam = team) AS fg_attempts,
       count(*) FILTER (WHERE posteam = team AND field_goal_result = 'made') AS fg_made,
       count(extra_point_result) FILTER (WHERE posteam = team) AS xp_attempts,
       count(*) FILTER (WHERE posteam = team AND extra_point_result = 'good') AS xp_made,
       max(score) FILTER (WHERE NOT isnan(score)) AS final_score
FROM sides GROUP BY ALL

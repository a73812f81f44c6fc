-- One row per (game_id, play_id): latest loaded_at, then the greater row in column order.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY game_id, play_id ORDER BY loaded_at DESC,
    game_id DESC NULLS LAST, play_id DESC NULLS LAST, old_game_id DESC NULLS LAST,
    home_team DESC NULLS LAST, away_team DESC NULLS LAST, season_type DESC NULLS LAST,
    week DESC NULLS LAST, season DESC NULLS LAST, posteam DESC NULLS LAST,
    posteam_type DESC NULLS LAST, defteam DESC NULLS LAST, yardline_100 DESC NULLS LAST,
    game_date DESC NULLS LAST, quarter_seconds_remaining DESC NULLS LAST,
    half_seconds_remaining DESC NULLS LAST, game_seconds_remaining DESC NULLS LAST,
    qtr DESC NULLS LAST, down DESC NULLS LAST, "time" DESC NULLS LAST, ydstogo DESC NULLS LAST,
    "desc" DESC NULLS LAST, play_type DESC NULLS LAST, yards_gained DESC NULLS LAST,
    shotgun DESC NULLS LAST, pass_location DESC NULLS LAST, run_location DESC NULLS LAST,
    air_yards DESC NULLS LAST, yards_after_catch DESC NULLS LAST,
    field_goal_result DESC NULLS LAST, extra_point_result DESC NULLS LAST,
    td_team DESC NULLS LAST, td_player_name DESC NULLS LAST, td_player_id DESC NULLS LAST,
    total_home_score DESC NULLS LAST, total_away_score DESC NULLS LAST,
    posteam_score DESC NULLS LAST, defteam_score DESC NULLS LAST,
    score_differential DESC NULLS LAST, ep DESC NULLS LAST, epa DESC NULLS LAST,
    yac_epa DESC NULLS LAST, air_epa DESC NULLS LAST, incomplete_pass DESC NULLS LAST,
    interception DESC NULLS LAST, fumble_lost DESC NULLS LAST, qb_hit DESC NULLS LAST,
    rush_attempt DESC NULLS LAST, pass_attempt DESC NULLS LAST, sack DESC NULLS LAST,
    touchdown DESC NULLS LAST, pass_touchdown DESC NULLS LAST, rush_touchdown DESC NULLS LAST,
    fumble DESC NULLS LAST, complete_pass DESC NULLS LAST, penalty DESC NULLS LAST,
    passer_player_id DESC NULLS LAST, passer_player_name DESC NULLS LAST,
    passing_yards DESC NULLS LAST, receiver_player_id DESC NULLS LAST,
    receiver_player_name DESC NULLS LAST, receiving_yards DESC NULLS LAST,
    rusher_player_id DESC NULLS LAST, rusher_player_name DESC NULLS LAST,
    rushing_yards DESC NULLS LAST, interception_player_id DESC NULLS LAST, cp DESC NULLS LAST,
    cpoe DESC NULLS LAST, time_of_day DESC NULLS LAST, stadium_id DESC NULLS LAST,
    game_stadium DESC NULLS LAST, roof DESC NULLS LAST, weather DESC NULLS LAST,
    pass DESC NULLS LAST, rush DESC NULLS LAST, special DESC NULLS LAST,
    first_down DESC NULLS LAST, drive DESC NULLS LAST, goal_to_go DESC NULLS LAST) AS rn
  FROM plays)
SELECT game_id, play_id, old_game_id, season, week, season_type, game_date, stadium_id,
       posteam, defteam, play_type, "desc", weather, yards_gained, epa, cpoe, passer_player_id,
       passer_player_name, pass, drive, goal_to_go, loaded_at
FROM ranked WHERE rn = 1

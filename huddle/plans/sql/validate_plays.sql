-- One row per play row and failed check.
WITH t AS (
  SELECT game_id, play_id, loaded_at, [
    CASE WHEN game_id IS NULL OR play_id IS NULL THEN 'missing_key' END,
    CASE WHEN coalesce(isnan(play_id) OR isnan(yardline_100) OR isnan(quarter_seconds_remaining) OR isnan(half_seconds_remaining) OR isnan(game_seconds_remaining)
         OR isnan(qtr) OR isnan(down) OR isnan(ydstogo) OR isnan(yards_gained) OR isnan(shotgun)
         OR isnan(air_yards) OR isnan(yards_after_catch) OR isnan(total_home_score) OR isnan(total_away_score) OR isnan(posteam_score)
         OR isnan(defteam_score) OR isnan(score_differential) OR isnan(ep) OR isnan(epa) OR isnan(yac_epa)
         OR isnan(air_epa) OR isnan(incomplete_pass) OR isnan(interception) OR isnan(fumble_lost) OR isnan(qb_hit)
         OR isnan(rush_attempt) OR isnan(pass_attempt) OR isnan(sack) OR isnan(touchdown) OR isnan(pass_touchdown)
         OR isnan(rush_touchdown) OR isnan(fumble) OR isnan(complete_pass) OR isnan(penalty) OR isnan(passing_yards)
         OR isnan(receiving_yards) OR isnan(rushing_yards) OR isnan(cp) OR isnan(cpoe) OR isnan(pass)
         OR isnan(rush) OR isnan(special) OR isnan(first_down) OR isnan(drive) OR isnan(goal_to_go), false) THEN 'nan_value' END,
    CASE WHEN coalesce(pass NOT IN (0, 1) OR rush NOT IN (0, 1) OR special NOT IN (0, 1) OR pass_attempt NOT IN (0, 1) OR rush_attempt NOT IN (0, 1)
         OR complete_pass NOT IN (0, 1) OR incomplete_pass NOT IN (0, 1) OR interception NOT IN (0, 1) OR sack NOT IN (0, 1) OR qb_hit NOT IN (0, 1)
         OR fumble NOT IN (0, 1) OR fumble_lost NOT IN (0, 1) OR touchdown NOT IN (0, 1) OR pass_touchdown NOT IN (0, 1) OR rush_touchdown NOT IN (0, 1)
         OR penalty NOT IN (0, 1) OR first_down NOT IN (0, 1) OR shotgun NOT IN (0, 1), false) THEN 'bad_flag' END,
    CASE WHEN (posteam IS NOT NULL AND NOT coalesce(posteam = home_team OR posteam = away_team, false))
           OR (defteam IS NOT NULL AND coalesce(defteam = posteam, false)) THEN 'bad_team' END,
    CASE WHEN NOT coalesce(season_type IN ('REG', 'POST'), false) THEN 'bad_season_type' END,
    CASE WHEN try_strptime(game_date, '%Y-%m-%d') IS NULL THEN 'bad_date' END] AS checks
  FROM plays)
SELECT game_id, play_id, loaded_at, unnest(list_filter(checks, lambda x: x IS NOT NULL)) AS "check"
FROM t

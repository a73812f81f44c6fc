-- uses: latest_injury_status
WITH timed AS (
  SELECT game_id, season, week, home_team, away_team, CASE WHEN time_of_day LIKE '____-__-__T%' THEN try_cast(time_of_day AS TIMESTAMPTZ) END AS played_at FROM plays),
kickoffs AS (
  SELECT game_id, season, week, min(played_at) AS kickoff FROM timed GROUP BY ALL HAVING min(played_at) IS NOT NULL),
sides AS (
  SELECT game_id, season, week, home_team AS team FROM timed UNION SELECT game_id, season, week, away_team FROM timed),
known AS (
  SELECT DISTINCT ON (game_id, season, week, team, gsis_id) s.game_id, kickoff, i.*
  FROM injuries i JOIN sides s ON s.season = i.season AND s.week = i.week AND s.team = i.team
  JOIN kickoffs k ON k.game_id = s.game_id AND k.season = s.season AND k.week = s.week
  WHERE gsis_id IS NOT NULL AND date_modified <= kickoff
  ORDER BY game_id, season, week, team, gsis_id, date_modified DESC, i.season DESC NULLS LAST, game_type DESC NULLS LAST,
    position DESC NULLS LAST, full_name DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
    report_primary_injury DESC NULLS LAST, report_secondary_injury DESC NULLS LAST, report_status DESC NULLS LAST,
    practice_primary_injury DESC NULLS LAST, practice_secondary_injury DESC NULLS LAST, practice_status DESC NULLS LAST)
SELECT k.game_id, k.season, k.week, k.team, k.gsis_id, k.kickoff, k.report_status, k.practice_status,
       k.date_modified AS reported_at, k.report_status IS DISTINCT FROM l.report_status AS changed_later
FROM known k JOIN latest_injury_status l
  ON l.season = k.season AND l.week = k.week AND l.team = k.team AND l.gsis_id = k.gsis_id

-- uses: player_game_kpis
-- How often players on an injury report played that week, by the latest report of each.
WITH latest AS (
  SELECT DISTINCT ON (season, week, team, gsis_id) * FROM injuries
  WHERE gsis_id IS NOT NULL AND game_type = 'REG'
  ORDER BY season, week, team, gsis_id, date_modified DESC, COLUMNS(*) DESC NULLS LAST),
points AS (
  SELECT player_id, season, week, sum(fantasy_points_ppr) AS points FROM player_game_kpis
  WHERE player_id IS NOT NULL GROUP BY ALL)
SELECT position, report_status, count(*) AS reports, count(p.player_id) AS played,
       count(p.player_id) / count(*) AS play_rate, avg(points) AS mean_points
FROM latest l LEFT JOIN points p ON p.player_id = l.gsis_id AND p.season = l.season AND p.week = l.week
WHERE report_status IS NOT NULL AND position IN ('QB', 'RB', 'FB', 'WR', 'TE') GROUP BY position, report_status

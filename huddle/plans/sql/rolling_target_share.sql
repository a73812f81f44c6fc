-- uses: player_game_kpis
-- Target share averaged over the current and previous two games of the season.
WITH r AS (
  SELECT DISTINCT player_id, season, week, game_id, rec_target_share FROM player_game_kpis
  WHERE player_id IS NOT NULL AND rec_target_share IS NOT NULL)
SELECT *,
  avg(rec_target_share) OVER w AS rolling_share,
  CAST(count(*) OVER w AS INTEGER) AS games_in_window
FROM r
WINDOW w AS (PARTITION BY player_id, season ORDER BY week, game_id, rec_target_share
             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)

-- uses: team_game_stats
-- Season totals of each team's offence.
WITH s AS (
  SELECT team, season, count(DISTINCT game_id) AS games,
         sum(team_pass_attempts) AS pass_attempts, sum(team_passing_yards) AS passing_yards,
         sum(team_pass_tds) AS pass_tds, sum(team_rush_attempts) AS rush_attempts,
         sum(team_rushing_yards) AS rushing_yards, sum(team_rush_tds) AS rush_tds,
         sum(team_sacked) AS sacked
  FROM team_game_stats WHERE team IS NOT NULL GROUP BY team, season)
SELECT *, CASE WHEN coalesce(pass_attempts, 0) + coalesce(rush_attempts, 0) = 0 THEN NULL
               ELSE coalesce(pass_attempts, 0)
                    / (coalesce(pass_attempts, 0) + coalesce(rush_attempts, 0)) END AS pass_rate
FROM s

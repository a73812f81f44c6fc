-- One row per player id: latest roster entry and career span.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY gsis_id ORDER BY season DESC,
    season DESC NULLS LAST, team DESC NULLS LAST, position DESC NULLS LAST,
    status DESC NULLS LAST, full_name DESC NULLS LAST, first_name DESC NULLS LAST,
    last_name DESC NULLS LAST, birth_date DESC NULLS LAST, height DESC NULLS LAST,
    college DESC NULLS LAST, high_school DESC NULLS LAST, gsis_id DESC NULLS LAST,
    espn_id DESC NULLS LAST, sportradar_id DESC NULLS LAST, yahoo_id DESC NULLS LAST,
    rotowire_id DESC NULLS LAST, pff_id DESC NULLS LAST, pfr_id DESC NULLS LAST,
    fantasy_data_id DESC NULLS LAST, years_exp DESC NULLS LAST,
    headshot_url DESC NULLS LAST) AS rn
  FROM rosters WHERE gsis_id IS NOT NULL),
span AS (
  SELECT gsis_id, min(season) AS first_season, max(season) AS last_season,
         count(DISTINCT season) AS seasons, count(DISTINCT team) AS teams
  FROM rosters WHERE gsis_id IS NOT NULL GROUP BY gsis_id)
SELECT r.gsis_id, r.full_name, r.position, r.team, s.first_season, s.last_season, s.seasons,
       s.teams
FROM ranked r JOIN span s ON r.gsis_id = s.gsis_id WHERE r.rn = 1

-- Rows loaded per dataset and season into an empty lake.
SELECT 'plays' AS dataset, season, count(*) AS "rows" FROM plays WHERE season >= 1999 GROUP BY season
UNION ALL
SELECT 'rosters', season, count(*) FROM rosters WHERE season >= 1999 GROUP BY season
UNION ALL
SELECT 'schedules', season, count(*) FROM schedules WHERE season >= 1999 GROUP BY season
UNION ALL
SELECT 'injuries', season, count(*) FROM injuries WHERE season >= 2009 GROUP BY season

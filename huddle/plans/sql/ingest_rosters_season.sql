-- The latest season of rosters as loaded into the lake.
SELECT * FROM rosters WHERE season = (SELECT max(season) FROM rosters) AND season >= 1999

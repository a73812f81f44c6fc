-- The latest season of injury reports as loaded into the lake.
SELECT * FROM injuries WHERE season = (SELECT max(season) FROM injuries) AND season >= 2009

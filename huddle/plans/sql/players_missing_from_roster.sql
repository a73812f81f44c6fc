-- Player ids in regular-season plays with no roster entry that season.
WITH named AS (
  SELECT season, unnest(list_distinct(list_filter(
           [passer_player_id, receiver_player_id, rusher_player_id], lambda x: x IS NOT NULL)))
         AS player_id
  FROM plays WHERE season_type = 'REG')
SELECT season, player_id, count(*) AS plays
FROM named n
WHERE NOT EXISTS (SELECT 1 FROM rosters r WHERE r.gsis_id = n.player_id AND r.season = n.season)
GROUP BY season, player_id

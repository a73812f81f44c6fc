-- Staged injury reports with the unit of the reported position.
SELECT *, CASE WHEN position IN ('LB', 'CB', 'S', 'DT', 'DE') THEN 'DEF'
               WHEN position IN ('G', 'WR', 'T', 'RB', 'TE', 'C', 'QB', 'FB', 'PR') THEN 'OFF'
               WHEN position IN ('K', 'LS', 'P', 'KR') THEN 'ST' END AS off_def
FROM injuries

-- uses: latest_injury_status
-- Players ruled out per season, week, team and unit.
SELECT season, week, team,
       CASE WHEN position IN ('LB', 'CB', 'S', 'DT', 'DE') THEN 'DEF'
            WHEN position IN ('G', 'WR', 'T', 'RB', 'TE', 'C', 'QB', 'FB', 'PR') THEN 'OFF'
            WHEN position IN ('K', 'LS', 'P', 'KR') THEN 'ST' END AS off_def,
       count(*) AS players_out
FROM latest_injury_status WHERE report_status = 'Out'
GROUP BY ALL

-- Latest report per (season, week, team, gsis_id); ties go to the greater row.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY season, week, team, gsis_id ORDER BY
    date_modified DESC, season DESC NULLS LAST, game_type DESC NULLS LAST,
    team DESC NULLS LAST, week DESC NULLS LAST, gsis_id DESC NULLS LAST,
    position DESC NULLS LAST, full_name DESC NULLS LAST, first_name DESC NULLS LAST,
    last_name DESC NULLS LAST, report_primary_injury DESC NULLS LAST,
    report_secondary_injury DESC NULLS LAST, report_status DESC NULLS LAST,
    practice_primary_injury DESC NULLS LAST, practice_secondary_injury DESC NULLS LAST,
    practice_status DESC NULLS LAST, date_modified DESC NULLS LAST) AS rn
  FROM injuries WHERE gsis_id IS NOT NULL)
SELECT season, week, team, gsis_id, full_name, position, report_status,
       report_primary_injury, practice_status, date_modified
FROM ranked WHERE rn = 1

-- Workbook sheets with language code, account flag, planner kind and media.
SELECT file, sheet, upper(substr(file, 1, 3)) AS language_code, starts_with(lower(file), 'csa') AS is_csa,
       CASE WHEN contains(sheet, 'Weekly Planner') THEN trim(substr(sheet, strpos(sheet, 'Weekly Planner') + 14)) END AS planner_kind,
       CASE WHEN contains(sheet, 'Weekly Planner') AND contains(trim(substr(sheet, strpos(sheet, 'Weekly Planner') + 14)), 'VRI') THEN 'VIDEO'
            WHEN contains(sheet, 'Weekly Planner') AND contains(trim(substr(sheet, strpos(sheet, 'Weekly Planner') + 14)), 'OPI') THEN 'OPI' END AS media,
       count(*) AS cells
FROM planner_cells GROUP BY file, sheet

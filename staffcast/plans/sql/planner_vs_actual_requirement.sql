-- uses: clean_call_feed, call_feed_current, clean_occupancy_feed, clean_fte_feed, clean_hybrid_feed, daily_staffing_totals, planner_long, daily_occ_assumptions, daily_datamart
-- Weekly planned staffing requirement against the mean daily datamart requirement of the week.
WITH planned AS (
  SELECT upper(substr(file, 1, 3)) AS language_code, week_of, location, level, sum(value) AS planned_requirement
  FROM planner_long
  WHERE NOT starts_with(lower(file), 'csa') AND NOT contains(sheet, 'VRI')
    AND location IN ('USD', 'Global') AND level IN ('L3', 'L4', 'L5') AND account IS NULL
    AND metric = 'Staffing Requirement (ACTUAL)'
  GROUP BY upper(substr(file, 1, 3)), week_of, location, level
)
SELECT p.language_code, p.week_of, p.location, p.level, p.planned_requirement,
       avg(d.requirement) AS actual_requirement, count(d.date) AS days,
       avg(d.requirement) - p.planned_requirement AS diff
FROM planned p
LEFT JOIN daily_datamart d
  ON d.media = 'OPI' AND upper(substr(replace(d.language, ' ', ''), 1, 3)) = p.language_code
 AND d.location = p.location AND d.level = p.level AND d.date BETWEEN p.week_of AND p.week_of + INTERVAL 6 DAY
GROUP BY p.language_code, p.week_of, p.location, p.level, p.planned_requirement

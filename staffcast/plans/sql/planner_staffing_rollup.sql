-- uses: planner_long
-- USD plus Global staffing per level and staffing metric; NULL when a location is missing.
SELECT file, week_of, level, metric,
       CASE WHEN count(DISTINCT location) = 2 THEN sum(v) END AS value
FROM (
  SELECT file, week_of, level, metric, location, sum(value) AS v
  FROM planner_long
  WHERE NOT starts_with(lower(file), 'csa') AND NOT contains(sheet, 'VRI')
    AND location IN ('USD', 'Global') AND level IN ('L3', 'L4', 'L5') AND account IS NULL
    AND metric IN ('Staffing (ACTUAL/FORECASTED)', 'Staffing Requirement Adjustment', 'Staffing Requirement (ACTUAL)',
                   'Staffing Requirement (ADJUSTED FORECAST)', 'Staffing Requirement (ORIGINAL FORECAST)',
                   'Staffing Requirement (Variance)')
  GROUP BY file, week_of, level, metric, location
) GROUP BY file, week_of, level, metric

-- uses: planner_long
-- Planned volume for location totals, level totals and the grand total; a missing leaf blanks a total.
WITH leaves AS (
  SELECT file, week_of, location, level, sum(value) AS v
  FROM planner_long
  WHERE NOT starts_with(lower(file), 'csa') AND NOT contains(sheet, 'VRI')
    AND location IN ('USD', 'Global') AND level IN ('L3', 'L4', 'L5') AND account IS NULL
    AND metric = 'Volume (ACTUAL)'
  GROUP BY file, week_of, location, level
), cells AS (
  SELECT * FROM (VALUES ('USD', 'Combined'), ('Global', 'Combined'), ('Combined', 'L3'), ('Combined', 'L4'),
                        ('Combined', 'L5'), ('Combined', 'Combined')) c(location, level)
), keys AS (SELECT DISTINCT file, week_of FROM leaves)
SELECT k.file, k.week_of, c.location, c.level,
       CASE WHEN count(l.v) = CASE WHEN c.location = 'Combined' AND c.level = 'Combined' THEN 6
                                   WHEN c.location = 'Combined' THEN 2 ELSE 3 END
            THEN sum(l.v) END AS volume
FROM keys k CROSS JOIN cells c
LEFT JOIN leaves l ON l.file = k.file AND l.week_of = k.week_of
  AND (c.location = 'Combined' OR l.location = c.location)
  AND (c.level = 'Combined' OR l.level = c.level)
GROUP BY k.file, k.week_of, c.location, c.level

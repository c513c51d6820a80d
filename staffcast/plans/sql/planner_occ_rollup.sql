-- uses: planner_long
-- Volume-weighted planned occupancy for location, level and grand totals.
WITH leaves AS (
  SELECT file, week_of, location, level,
         sum(CASE WHEN metric = 'OCC Assumptions' THEN value END) AS occ,
         sum(CASE WHEN metric = 'Volume (ACTUAL)' THEN value END) AS vol
  FROM planner_long
  WHERE NOT starts_with(lower(file), 'csa') AND NOT contains(sheet, 'VRI')
    AND location IN ('USD', 'Global') AND level IN ('L3', 'L4', 'L5') AND account IS NULL
    AND metric IN ('OCC Assumptions', 'Volume (ACTUAL)')
  GROUP BY file, week_of, location, level
), keys AS (SELECT DISTINCT file, week_of FROM leaves),
cells AS (
  SELECT * FROM (VALUES ('USD', 'Combined'), ('Global', 'Combined'), ('Combined', 'L3'), ('Combined', 'L4'),
                        ('Combined', 'L5'), ('Combined', 'Combined')) c(location, level)
)
SELECT k.file, k.week_of, c.location, c.level,
       CASE WHEN count(l.occ) = CASE WHEN c.location = 'Combined' AND c.level = 'Combined' THEN 6
                                     WHEN c.location = 'Combined' THEN 2 ELSE 3 END
             AND count(l.vol) = CASE WHEN c.location = 'Combined' AND c.level = 'Combined' THEN 6
                                     WHEN c.location = 'Combined' THEN 2 ELSE 3 END
             AND sum(l.vol) <> 0
            THEN sum(l.occ * l.vol) / sum(l.vol) END AS occ_assumption
FROM keys k CROSS JOIN cells c
LEFT JOIN leaves l ON l.file = k.file AND l.week_of = k.week_of
  AND (c.location = 'Combined' OR l.location = c.location)
  AND (c.level = 'Combined' OR l.level = c.level)
GROUP BY k.file, k.week_of, c.location, c.level

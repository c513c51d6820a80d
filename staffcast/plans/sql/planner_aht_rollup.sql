-- uses: planner_long
-- Volume-weighted handle time for location, level and grand totals; the grand total nests the two locations.
WITH leaves AS (
  SELECT file, week_of, location, level,
         sum(CASE WHEN metric = 'AHT (ACTUAL)' THEN value END) AS aht,
         sum(CASE WHEN metric = 'Volume (ACTUAL)' THEN value END) AS vol
  FROM planner_long
  WHERE NOT starts_with(lower(file), 'csa') AND NOT contains(sheet, 'VRI')
    AND location IN ('USD', 'Global') AND level IN ('L3', 'L4', 'L5') AND account IS NULL
    AND metric IN ('AHT (ACTUAL)', 'Volume (ACTUAL)')
  GROUP BY file, week_of, location, level
), keys AS (SELECT DISTINCT file, week_of FROM leaves),
grid AS (
  SELECT k.file, k.week_of, l.location, v.level
  FROM keys k, (VALUES ('USD'), ('Global')) l(location), (VALUES ('L3'), ('L4'), ('L5')) v(level)
), full_leaves AS (
  SELECT g.file, g.week_of, g.location, g.level, l.aht, l.vol
  FROM grid g LEFT JOIN leaves l USING (file, week_of, location, level)
), cells AS (
  SELECT file, week_of, location, 'Combined' AS level,
         CASE WHEN count(aht) = 3 AND count(vol) = 3 AND sum(vol) <> 0 THEN sum(aht * vol) / sum(vol) END AS aht,
         CASE WHEN count(vol) = 3 THEN sum(vol) END AS vol
  FROM full_leaves GROUP BY file, week_of, location
  UNION ALL
  SELECT file, week_of, 'Combined', level,
         CASE WHEN count(aht) = 2 AND count(vol) = 2 AND sum(vol) <> 0 THEN sum(aht * vol) / sum(vol) END, NULL
  FROM full_leaves GROUP BY file, week_of, level
)
SELECT file, week_of, location, level, aht FROM cells
UNION ALL
SELECT u.file, u.week_of, 'Combined', 'Combined',
       CASE WHEN u.vol + g.vol <> 0 THEN (u.aht * u.vol + g.aht * g.vol) / (u.vol + g.vol) END
FROM cells u JOIN cells g ON u.file = g.file AND u.week_of = g.week_of
WHERE u.location = 'USD' AND u.level = 'Combined' AND g.location = 'Global' AND g.level = 'Combined'

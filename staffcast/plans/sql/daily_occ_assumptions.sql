-- uses: planner_long
-- Weekly planned occupancy spread over seven days; VRI values apply to both locations.
SELECT d.date, code AS language_code, media, loc AS location, level, avg(value) AS occ_assumption
FROM (
  SELECT upper(substr(file, 1, 3)) AS code,
         CASE WHEN contains(sheet, 'VRI') THEN 'VIDEO' ELSE 'OPI' END AS media,
         unnest(CASE WHEN contains(sheet, 'VRI') THEN ['USD', 'Global'] ELSE [location] END) AS loc,
         level, week_of, value
  FROM planner_long
  WHERE metric = 'OCC Assumptions' AND level IN ('L3', 'L4', 'L5') AND NOT starts_with(lower(file), 'csa')
    AND (contains(sheet, 'VRI') OR location IN ('USD', 'Global'))
) r, LATERAL (SELECT CAST(r.week_of + INTERVAL (k) DAY AS DATE) AS date FROM range(7) t(k)) d
GROUP BY d.date, code, media, loc, level

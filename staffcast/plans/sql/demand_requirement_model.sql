-- uses: clean_call_feed, call_feed_current, clean_occupancy_feed, clean_fte_feed, clean_hybrid_feed, daily_staffing_totals, planner_long, daily_occ_assumptions, daily_datamart
-- requirement ~ a + b z(demand) on complete rows with a 70/30 time split; fit and error on both sides.
WITH rows AS (
  SELECT * FROM daily_datamart
  WHERE met IS NOT NULL AND q2 IS NOT NULL AND aht IS NOT NULL AND demand IS NOT NULL AND occ_assumption IS NOT NULL
    AND requirement IS NOT NULL AND staffing IS NOT NULL AND occupancy IS NOT NULL AND staffing_diff IS NOT NULL
    AND abn_pct IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER s - 1 AS pos, count(*) OVER (PARTITION BY language, media, location, level) AS n
  FROM rows WINDOW s AS (PARTITION BY language, media, location, level ORDER BY date)
), split AS (
  SELECT *, CASE WHEN date <= max(CASE WHEN pos = CAST(floor(n * 0.7) AS BIGINT) THEN date END)
                      OVER (PARTITION BY language, media, location, level) THEN 'train' ELSE 'test' END AS split
  FROM ranked
), scaler AS (
  SELECT language, media, location, level, avg(demand) AS mean,
         CASE WHEN coalesce(stddev_pop(demand), 0) = 0 THEN 1.0 ELSE stddev_pop(demand) END AS scale
  FROM split WHERE split = 'train' GROUP BY language, media, location, level
), z AS (
  SELECT s.*, (s.demand - c.mean) / c.scale AS z, c.mean, c.scale
  FROM split s JOIN scaler c USING (language, media, location, level)
), fit AS (
  SELECT language, media, location, level, mean, scale,
         coalesce(CASE WHEN var_pop(z) > 0 THEN covar_pop(z, requirement) / var_pop(z) END, 0.0) AS b,
         avg(requirement) - coalesce(CASE WHEN var_pop(z) > 0 THEN covar_pop(z, requirement) / var_pop(z) END, 0.0) * avg(z) AS a
  FROM z WHERE split = 'train' GROUP BY language, media, location, level, mean, scale
), err AS (
  SELECT z.language, z.media, z.location, z.level, z.split, count(*) AS n,
         avg(power(z.requirement - (f.a + f.b * z.z), 2)) AS mse,
         sum(power(z.requirement - (f.a + f.b * z.z), 2)) AS sse, var_pop(z.requirement) * count(*) AS sst
  FROM z JOIN fit f USING (language, media, location, level)
  GROUP BY z.language, z.media, z.location, z.level, z.split
), metrics AS (
  SELECT *, CASE WHEN n < 2 THEN NULL WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sse / sst END AS r2
  FROM err
)
SELECT f.language, f.media, f.location, f.level,
       coalesce(tr.n, 0) AS n_train, coalesce(te.n, 0) AS n_test, f.mean, f.scale, f.a, f.b,
       tr.r2 AS r2_train, te.r2 AS r2_test, tr.mse AS mse_train, te.mse AS mse_test
FROM fit f
LEFT JOIN metrics tr ON tr.split = 'train' AND tr.language = f.language AND tr.media = f.media AND tr.location = f.location AND tr.level = f.level
LEFT JOIN metrics te ON te.split = 'test' AND te.language = f.language AND te.media = f.media AND te.location = f.location AND te.level = f.level

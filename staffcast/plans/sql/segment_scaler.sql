-- uses: clean_call_feed, call_feed_current, clean_occupancy_feed, clean_fte_feed, clean_hybrid_feed, daily_staffing_totals, planner_long, daily_occ_assumptions, daily_datamart, time_split
-- Train-day mean and population deviation (1 when 0) of six model inputs per segment.
WITH train AS (
  SELECT d.* FROM daily_datamart d JOIN time_split t USING (date, language, media, location, level)
  WHERE t.split = 'train'
), long AS (
  SELECT language, media, location, level, f.feature,
         CASE f.feature WHEN 'q2' THEN q2 WHEN 'abn_pct' THEN abn_pct WHEN 'occ_assumption' THEN occ_assumption
                        WHEN 'staffing' THEN staffing WHEN 'demand' THEN demand ELSE occupancy END AS x
  FROM train, (VALUES ('q2'), ('abn_pct'), ('occ_assumption'), ('staffing'), ('demand'), ('occupancy')) f(feature)
)
SELECT language, media, location, level, feature, count(x) AS n, avg(x) AS mean,
       CASE WHEN coalesce(stddev_pop(x), 0) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM long GROUP BY language, media, location, level, feature

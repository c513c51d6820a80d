-- uses: clean_call_feed, call_feed_current, clean_occupancy_feed, clean_fte_feed, clean_hybrid_feed, daily_staffing_totals, planner_long, daily_occ_assumptions, daily_datamart
-- Train up to the date at 0-based position floor(0.7 n) of each segment, test after.
SELECT date, language, media, location, level,
       CASE WHEN date <= cut THEN 'train' ELSE 'test' END AS split
FROM (
  SELECT *, max(CASE WHEN rn - 1 = CAST(floor(n * 0.7) AS BIGINT) THEN date END)
              OVER (PARTITION BY language, media, location, level) AS cut
  FROM (SELECT date, language, media, location, level,
               row_number() OVER (PARTITION BY language, media, location, level ORDER BY date) AS rn,
               count(*) OVER (PARTITION BY language, media, location, level) AS n
        FROM daily_datamart)
)

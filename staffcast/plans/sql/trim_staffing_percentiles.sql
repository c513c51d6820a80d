-- uses: clean_call_feed, call_feed_current, clean_occupancy_feed, clean_fte_feed, clean_hybrid_feed, daily_staffing_totals, planner_long, daily_occ_assumptions, daily_datamart
-- Staffed days between the segment's 5th and 95th staffing percentiles, inclusive.
SELECT d.date, d.language, d.media, d.location, d.level, d.staffing
FROM daily_datamart d
JOIN (SELECT language, media, location, level, quantile_cont(staffing, 0.05) AS lo, quantile_cont(staffing, 0.95) AS hi
      FROM daily_datamart WHERE staffing > 0 GROUP BY language, media, location, level) b
  USING (language, media, location, level)
WHERE d.staffing > 0 AND d.staffing BETWEEN b.lo AND b.hi

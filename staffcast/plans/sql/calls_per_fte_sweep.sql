-- uses: clean_call_feed, call_feed_current, clean_occupancy_feed, clean_fte_feed, clean_hybrid_feed, daily_staffing_totals, planner_long, daily_occ_assumptions, daily_datamart, segment_medians
-- Median calls per FTE with median staffing moved by -10..+10 percent.
SELECT language, media, location, level, CAST(p.pct AS INTEGER) AS pct, staffing * (1 + p.pct / 100.0) AS staffing,
       CASE WHEN staffing * (1 + p.pct / 100.0) = 0 THEN 0.0 ELSE calls / (staffing * (1 + p.pct / 100.0)) END AS calls_per_fte
FROM segment_medians, (VALUES (-10), (-5), (0), (5), (10)) p(pct)

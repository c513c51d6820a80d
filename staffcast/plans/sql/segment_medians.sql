-- uses: clean_call_feed, call_feed_current, clean_occupancy_feed, clean_fte_feed, clean_hybrid_feed, daily_staffing_totals, planner_long, daily_occ_assumptions, daily_datamart
-- Per-segment medians after zero-filling missing measures.
SELECT language, media, location, level,
       median(coalesce(calls, 0.0)) AS calls, median(coalesce(demand, 0.0)) AS demand,
       median(coalesce(q2, 0.0)) AS q2, median(coalesce(abn_pct, 0.0)) AS abn_pct,
       median(coalesce(occ_assumption, 0.0)) AS occ_assumption, median(coalesce(staffing, 0.0)) AS staffing,
       median(coalesce(occupancy, 0.0)) AS occupancy
FROM daily_datamart GROUP BY language, media, location, level

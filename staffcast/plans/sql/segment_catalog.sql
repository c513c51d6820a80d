-- uses: clean_call_feed, call_feed_current, clean_occupancy_feed, clean_fte_feed, clean_hybrid_feed, daily_staffing_totals, planner_long, daily_occ_assumptions, daily_datamart
-- Segments in the datamart with day counts and date range.
SELECT language, media, location, level, count(*) AS days, min(date) AS first_date, max(date) AS last_date
FROM daily_datamart GROUP BY language, media, location, level

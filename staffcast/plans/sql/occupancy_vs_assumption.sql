-- uses: clean_call_feed, call_feed_current, clean_occupancy_feed, clean_fte_feed, clean_hybrid_feed, daily_staffing_totals, planner_long, daily_occ_assumptions, daily_datamart
-- Weekly actual versus planned occupancy per segment.
SELECT CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week_of, language, media, location, level,
       count(*) AS days, avg(occupancy) AS occupancy_mean, avg(occ_assumption) AS assumption_mean,
       avg(occupancy) - avg(occ_assumption) AS gap, count(*) FILTER (WHERE occupancy > occ_assumption) AS days_above
FROM daily_datamart
GROUP BY CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE), language, media, location, level

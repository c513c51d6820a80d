-- uses: clean_call_feed, call_feed_current, clean_occupancy_feed, clean_fte_feed, clean_hybrid_feed, daily_staffing_totals, planner_long, daily_occ_assumptions, daily_datamart
-- Weekly sums and call-weighted service measures per segment.
SELECT CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week_of, language, media, location, level,
       count(*) AS days, coalesce(sum(calls), 0.0) AS calls, coalesce(sum(abns), 0.0) AS abns,
       coalesce(sum(demand), 0.0) AS demand,
       CASE WHEN sum(calls) <> 0 THEN sum(CASE WHEN q2 IS NOT NULL AND calls IS NOT NULL THEN q2 * calls END) / sum(calls) END AS q2_weighted,
       CASE WHEN sum(calls) <> 0 THEN sum(CASE WHEN occupancy IS NOT NULL AND calls IS NOT NULL THEN occupancy * calls END) / sum(calls) END AS occupancy_weighted,
       avg(staffing) AS staffing_mean, avg(requirement) AS requirement_mean
FROM daily_datamart
GROUP BY CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE), language, media, location, level

-- uses: clean_call_feed, call_feed_current, clean_occupancy_feed, clean_fte_feed, clean_hybrid_feed, daily_staffing_totals, planner_long, daily_occ_assumptions, daily_datamart
-- Weekly staffing against requirement on days with both, and understaffed days.
SELECT week_of, language, media, location, level, paired_days, staffing_sum, requirement_sum,
       CASE WHEN requirement_sum <> 0 THEN staffing_sum / requirement_sum END AS coverage, understaffed_days
FROM (
  SELECT CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week_of, language, media, location, level,
         count(*) FILTER (WHERE staffing IS NOT NULL AND requirement IS NOT NULL) AS paired_days,
         coalesce(sum(CASE WHEN staffing IS NOT NULL AND requirement IS NOT NULL THEN staffing END), 0.0) AS staffing_sum,
         coalesce(sum(CASE WHEN staffing IS NOT NULL AND requirement IS NOT NULL THEN requirement END), 0.0) AS requirement_sum,
         count(*) FILTER (WHERE staffing IS NOT NULL AND requirement IS NOT NULL AND staffing < requirement) AS understaffed_days
  FROM daily_datamart
  GROUP BY CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE), language, media, location, level
)

-- uses: clean_call_feed, call_feed_current, clean_occupancy_feed, clean_fte_feed, clean_hybrid_feed, daily_staffing_totals, planner_long, daily_occ_assumptions, daily_datamart
-- Previous-row values and the seven-row rolling mean of calls per segment.
SELECT date, language, media, location, level,
       lag(calls) OVER w AS calls_lag1, lag(demand) OVER w AS demand_lag1, lag(aht) OVER w AS aht_lag1,
       lag(occupancy) OVER w AS occupancy_lag1,
       CASE WHEN count(calls) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7
            THEN avg(calls) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS calls_roll7
FROM daily_datamart
WINDOW w AS (PARTITION BY language, media, location, level ORDER BY date)

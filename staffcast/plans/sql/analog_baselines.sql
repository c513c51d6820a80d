-- uses: clean_call_feed, call_feed_current, clean_occupancy_feed, clean_fte_feed, clean_hybrid_feed, daily_staffing_totals, planner_long, daily_occ_assumptions, daily_datamart
-- Each analog request's seven-day baseline: demand, staffing, assumption and weekly FTE requirement.
SELECT r.request_id, count(d.date) AS baseline_days, coalesce(sum(d.demand), 0.0) AS weekly_demand,
       coalesce(sum(d.demand), 0.0) / 7.0 AS daily_demand, avg(d.staffing) AS staffing_mean,
       max(d.staffing) AS staffing_max, avg(d.occ_assumption) AS occ_assumption_mean,
       CASE WHEN 2250.0 * avg(d.occ_assumption) IS NULL OR 2250.0 * avg(d.occ_assumption) = 0 THEN 0
            ELSE CAST(trunc(coalesce(sum(d.demand), 0.0) / (2250.0 * avg(d.occ_assumption))) AS BIGINT) END AS weekly_fte_requirement
FROM analog_requests r
LEFT JOIN daily_datamart d
  ON d.language = upper(trim(r.language)) AND d.media = r.req_media AND d.location = r.location
 AND d.level = r.level AND d.date BETWEEN r.start_date AND r.start_date + INTERVAL 6 DAY
GROUP BY r.request_id

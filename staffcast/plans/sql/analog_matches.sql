-- uses: clean_call_feed, call_feed_current, clean_occupancy_feed, clean_fte_feed, clean_hybrid_feed, daily_staffing_totals, planner_long, daily_occ_assumptions, daily_datamart, analog_baselines
-- Historical days of the request's dataset inside both bands around the adjusted demand and staffing.
WITH adj AS (
  SELECT b.request_id, upper(trim(r.language)) AS language, r.req_media AS media,
         b.daily_demand * (1 + r.demand_pct / 100.0) AS adjusted_demand,
         CASE WHEN r.staffing_method = 'percentage' THEN
                CASE WHEN r.staffing_direction = 'increase' THEN b.staffing_mean * (1 + r.staffing_amount / 100.0)
                     ELSE b.staffing_mean * (1 - r.staffing_amount / 100.0) END
              ELSE CASE WHEN r.staffing_direction = 'increase' THEN b.staffing_mean + r.staffing_amount
                        ELSE greatest(b.staffing_mean - r.staffing_amount, 0.0) END END AS adjusted_staffing
  FROM analog_baselines b JOIN analog_requests r USING (request_id)
)
SELECT a.request_id, d.date, d.location, d.level, d.demand, d.staffing
FROM adj a JOIN daily_datamart d
  ON d.language = a.language AND d.media = a.media
 AND d.demand >= 0.9 * a.adjusted_demand AND d.demand <= 1.1 * a.adjusted_demand
 AND d.staffing >= 0.9 * a.adjusted_staffing AND d.staffing <= 1.1 * a.adjusted_staffing

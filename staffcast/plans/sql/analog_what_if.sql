-- uses: clean_call_feed, call_feed_current, clean_occupancy_feed, clean_fte_feed, clean_hybrid_feed, daily_staffing_totals, planner_long, daily_occ_assumptions, daily_datamart
-- Each analog request: baseline week, adjusted values, analog days inside both bands and their KPIs.
WITH base AS (
  SELECT r.request_id, r.demand_pct, r.staffing_method, r.staffing_direction, r.staffing_amount,
         upper(trim(r.language)) AS language, r.req_media AS media,
         count(d.date) AS baseline_days, coalesce(sum(d.demand), 0.0) AS weekly_demand,
         avg(d.staffing) AS staffing_mean, max(d.staffing) AS staffing_max, avg(d.occ_assumption) AS occ_mean
  FROM analog_requests r
  LEFT JOIN daily_datamart d
    ON d.language = upper(trim(r.language)) AND d.media = r.req_media AND d.location = r.location
   AND d.level = r.level AND d.date BETWEEN r.start_date AND r.start_date + INTERVAL 6 DAY
  GROUP BY ALL
), adj AS (
  SELECT *, weekly_demand / 7.0 AS daily_demand,
    weekly_demand / 7.0 * (1 + demand_pct / 100.0) AS adjusted_demand,
    CASE WHEN staffing_method = 'percentage' THEN
           CASE WHEN staffing_direction = 'increase' THEN staffing_mean * (1 + staffing_amount / 100.0)
                ELSE staffing_mean * (1 - staffing_amount / 100.0) END
         ELSE CASE WHEN staffing_direction = 'increase' THEN staffing_mean + staffing_amount
                   ELSE greatest(staffing_mean - staffing_amount, 0.0) END END AS adjusted_staffing_mean,
    CASE WHEN staffing_method = 'percentage' THEN
           CASE WHEN staffing_direction = 'increase' THEN staffing_max * (1 + staffing_amount / 100.0)
                ELSE staffing_max * (1 - staffing_amount / 100.0) END
         ELSE CASE WHEN staffing_direction = 'increase' THEN staffing_max + staffing_amount
                   ELSE greatest(staffing_max - staffing_amount, 0.0) END END AS adjusted_staffing_max
  FROM base
), m AS (
  SELECT a.request_id, count(d.date) AS n,
         sum(d.calls) AS calls_sum,
         sum(CASE WHEN d.q2 IS NOT NULL AND d.calls IS NOT NULL THEN d.q2 * d.calls END) AS q2w, avg(d.q2) AS q2a,
         sum(CASE WHEN d.occupancy IS NOT NULL AND d.calls IS NOT NULL THEN d.occupancy * d.calls END) AS occw, avg(d.occupancy) AS occa,
         sum(CASE WHEN d.abn_pct IS NOT NULL AND d.calls IS NOT NULL THEN d.abn_pct * d.calls END) AS abnw, avg(d.abn_pct) AS abna
  FROM adj a JOIN daily_datamart d
    ON d.language = a.language AND d.media = a.media
   AND d.demand >= 0.9 * a.adjusted_demand AND d.demand <= 1.1 * a.adjusted_demand
   AND d.staffing >= 0.9 * a.adjusted_staffing_mean AND d.staffing <= 1.1 * a.adjusted_staffing_mean
  GROUP BY a.request_id
)
SELECT a.request_id, a.baseline_days, a.daily_demand, a.staffing_mean, a.staffing_max, a.adjusted_demand,
       a.adjusted_staffing_mean, a.adjusted_staffing_max, coalesce(m.n, 0) AS n_matches,
       CASE WHEN coalesce(m.n, 0) < 5 THEN 'Low' WHEN coalesce(m.n, 0) <= 10 THEN 'Moderate' ELSE 'High' END AS reliability,
       CASE WHEN m.calls_sum > 0 THEN coalesce(m.q2w, 0.0) / m.calls_sum ELSE m.q2a END AS q2,
       CASE WHEN m.calls_sum > 0 THEN coalesce(m.occw, 0.0) / m.calls_sum ELSE m.occa END AS occupancy,
       CASE WHEN m.calls_sum > 0 THEN coalesce(m.abnw, 0.0) / m.calls_sum ELSE m.abna END AS abn_pct,
       CASE WHEN 2250.0 * a.occ_mean IS NULL OR 2250.0 * a.occ_mean = 0 THEN 0
            ELSE CAST(trunc(a.weekly_demand / (2250.0 * a.occ_mean)) AS BIGINT) END AS weekly_fte_requirement
FROM adj a LEFT JOIN m ON a.request_id = m.request_id

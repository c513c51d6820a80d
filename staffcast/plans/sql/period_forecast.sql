-- uses: clean_call_feed, call_feed_current, clean_occupancy_feed, clean_fte_feed, clean_hybrid_feed, daily_staffing_totals, planner_long, daily_occ_assumptions, daily_datamart, demand_requirement_model
-- Forecast over each request's week, month or year per segment, days without data at demand 0.
WITH req AS (
  SELECT request_id, demand_pct,
         CASE period WHEN 'weekly' THEN on_date - CAST(isodow(on_date) - 1 AS INTEGER)
                     WHEN 'monthly' THEN CAST(date_trunc('month', on_date) AS DATE)
                     ELSE CAST(date_trunc('year', on_date) AS DATE) END AS d0,
         CASE period WHEN 'weekly' THEN on_date - CAST(isodow(on_date) - 1 AS INTEGER) + 6
                     WHEN 'monthly' THEN last_day(on_date)
                     ELSE make_date(year(on_date), 12, 31) END AS d1
  FROM period_requests WHERE period IN ('weekly', 'monthly', 'yearly')
), days AS (
  SELECT r.request_id, r.demand_pct, CAST(g.d AS DATE) AS date
  FROM req r, LATERAL (SELECT unnest(generate_series(CAST(r.d0 AS TIMESTAMP), CAST(r.d1 AS TIMESTAMP), INTERVAL 1 DAY)) AS d) g
), spine AS (
  SELECT m.language, m.media, m.location, m.level, m.mean, m.scale, m.a, m.b, d.request_id, d.demand_pct, d.date,
         dm.date IS NOT NULL AS has, dm.demand, dm.requirement
  FROM demand_requirement_model m CROSS JOIN days d
  LEFT JOIN daily_datamart dm ON dm.language = m.language AND dm.media = m.media AND dm.location = m.location
    AND dm.level = m.level AND dm.date = d.date
), per_day AS (
  SELECT *, CASE WHEN has THEN demand ELSE 0.0 END * (1 + demand_pct / 100.0) AS new_demand
  FROM spine
)
SELECT language, media, location, level, request_id, count(*) AS days, count(*) FILTER (WHERE has) AS days_with_data,
       avg(CASE WHEN has THEN demand END) AS avg_demand, avg(new_demand) AS new_demand_mean,
       avg(a + b * (new_demand - mean) / scale) AS predicted_mean,
       CASE WHEN count(*) FILTER (WHERE has) = count(*) THEN avg(requirement) END AS actual_mean,
       100.0 * (avg(a + b * (new_demand - mean) / scale) - CASE WHEN count(*) FILTER (WHERE has) = count(*) THEN avg(requirement) END)
         / nullif(CASE WHEN count(*) FILTER (WHERE has) = count(*) THEN avg(requirement) END, 0) AS pct_change
FROM per_day GROUP BY language, media, location, level, request_id

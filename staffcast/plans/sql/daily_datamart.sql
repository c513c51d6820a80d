-- uses: clean_call_feed, call_feed_current, clean_occupancy_feed, clean_fte_feed, clean_hybrid_feed, daily_staffing_totals, planner_long, daily_occ_assumptions
-- The daily datamart: current calls joined to occupancy, planned assumptions and reliable staffing.
SELECT date, language, media, location, level, abns, calls, q2, aht, abn_pct, met, missed,
       calls * aht AS demand, occ_assumption,
       CASE WHEN (2250.0 / 7.0) * occ_assumption <> 0 THEN (calls * aht) / ((2250.0 / 7.0) * occ_assumption) END AS requirement,
       staffing, occupancy,
       staffing - lag(staffing) OVER (PARTITION BY language, media, location, level ORDER BY date) AS staffing_diff
FROM (
  SELECT j.date, j.language, j.media, j.location, j.level, j.abns, j.calls, j.q2, j.aht, j.abn_pct, j.met, j.missed,
         coalesce(j.occ_assumption, avg(j.occ_assumption) OVER (PARTITION BY j.language)) AS occ_assumption,
         j.staffing,
         coalesce(j.occupancy, avg(j.occupancy) OVER (PARTITION BY j.language)) AS occupancy
  FROM (
    SELECT c.*, o.occupancy, a.occ_assumption, s.staffing
    FROM call_feed_current c
    JOIN (SELECT date, language, media, location, level, avg(occupancy) AS occupancy
          FROM clean_occupancy_feed WHERE date IS NOT NULL
          GROUP BY date, language, media, location, level) o
      ON c.date = o.date AND c.language = o.language AND c.media = o.media AND c.location = o.location AND c.level = o.level
    JOIN daily_occ_assumptions a
      ON c.date = a.date AND upper(substr(replace(c.language, ' ', ''), 1, 3)) = a.language_code
     AND c.media = a.media AND c.location = a.location AND c.level = a.level
    LEFT JOIN (
      SELECT t.date, t.language, t.location, t.level, t.opi_total AS staffing
      FROM daily_staffing_totals t
      JOIN (SELECT language, quantile_cont(opi_total, 0.2) AS threshold FROM daily_staffing_totals GROUP BY language) q
        ON t.language = q.language
      WHERE t.opi_total > q.threshold
    ) s ON c.date = s.date AND c.language = s.language AND c.location = s.location AND c.level = s.level
  ) j
)

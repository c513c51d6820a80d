-- uses: clean_fte_feed, clean_hybrid_feed, daily_staffing_totals
-- 20th-percentile OPI staffing per language and the days strictly above it.
SELECT s.language, s.rows, s.threshold,
       (SELECT count(*) FROM daily_staffing_totals d WHERE d.language = s.language AND d.opi_total > s.threshold) AS rows_kept
FROM (SELECT language, count(*) AS rows, quantile_cont(opi_total, 0.2) AS threshold
      FROM daily_staffing_totals GROUP BY language) s

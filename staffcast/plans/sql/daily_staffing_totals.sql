-- uses: clean_fte_feed, clean_hybrid_feed
-- Staffed FTEs per day, language, location and level, hybrid agents allocated by share.
SELECT t.date, t.language, t.location, t.level, t.opi, t.video, t.hybrid,
       coalesce(CASE WHEN t.level = 'L4' THEN h.l4_share WHEN t.level = 'L5' THEN h.l5_share END, 0.0) AS share,
       t.hybrid * coalesce(CASE WHEN t.level = 'L4' THEN h.l4_share WHEN t.level = 'L5' THEN h.l5_share END, 0.0) AS hybrid_alloc,
       t.opi + t.hybrid * coalesce(CASE WHEN t.level = 'L4' THEN h.l4_share WHEN t.level = 'L5' THEN h.l5_share END, 0.0) AS opi_total,
       t.video + t.hybrid * coalesce(CASE WHEN t.level = 'L4' THEN h.l4_share WHEN t.level = 'L5' THEN h.l5_share END, 0.0) AS vri_total
FROM (
  SELECT date, language, location, level,
         coalesce(sum(CASE WHEN product = 'OPI' THEN ftes END), 0.0) AS opi,
         coalesce(sum(CASE WHEN product = 'VIDEO' THEN ftes END), 0.0) AS video,
         coalesce(sum(CASE WHEN product = 'Hybrid' THEN ftes END), 0.0) AS hybrid
  FROM (SELECT DISTINCT source_file, date, language, location, level, product, ftes
        FROM clean_fte_feed
        WHERE date IS NOT NULL AND language IS NOT NULL AND location IS NOT NULL AND level IS NOT NULL)
  GROUP BY date, language, location, level
) t
LEFT JOIN (
  SELECT language, l4_share, l5_share FROM (
    SELECT *, row_number() OVER (PARTITION BY language ORDER BY source_file, line_no) AS rn
    FROM clean_hybrid_feed WHERE language IS NOT NULL) WHERE rn = 1
) h ON t.language = h.language

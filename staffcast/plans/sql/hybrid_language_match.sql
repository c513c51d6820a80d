-- uses: clean_call_feed, clean_hybrid_feed
-- Each calls language and the first hybrid line with exactly the same key.
SELECT l.language, h.language IS NOT NULL AS matched, h.source_file, h.line_no, h.l4_share, h.l5_share
FROM (SELECT DISTINCT language FROM clean_call_feed WHERE coalesce(language, '') <> '') l
LEFT JOIN (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY language ORDER BY source_file, line_no) AS rn
                 FROM clean_hybrid_feed WHERE language IS NOT NULL) WHERE rn = 1
) h ON l.language = h.language

-- uses: clean_call_feed, clean_fte_feed, clean_occupancy_feed
-- Failing feed lines with the first failing check and the raw text of that field.
SELECT 'calls' AS feed, c.source_file, c.line_no,
       CASE WHEN c.date IS NULL THEN 'bad_date' WHEN coalesce(trim(r.language), '') = '' THEN 'no_language' ELSE 'bad_measure' END AS reason,
       CASE WHEN c.date IS NULL THEN r.start_date WHEN coalesce(trim(r.language), '') = '' THEN r.language ELSE r.calls END AS raw_value
FROM clean_call_feed c JOIN call_feed r ON c.source_file = r.source_file AND c.line_no = r.line_no
WHERE c.date IS NULL OR coalesce(trim(r.language), '') = '' OR c.calls IS NULL
UNION ALL
SELECT 'fte', c.source_file, c.line_no,
       CASE WHEN c.date IS NULL THEN 'bad_date' WHEN coalesce(trim(r.language), '') = '' THEN 'no_language' ELSE 'bad_measure' END,
       CASE WHEN c.date IS NULL THEN r.start_date WHEN coalesce(trim(r.language), '') = '' THEN r.language ELSE r.weekly_ftes END
FROM clean_fte_feed c JOIN fte_feed r ON c.source_file = r.source_file AND c.line_no = r.line_no
WHERE c.date IS NULL OR coalesce(trim(r.language), '') = '' OR c.ftes IS NULL
UNION ALL
SELECT 'occupancy', c.source_file, c.line_no,
       CASE WHEN c.date IS NULL THEN 'bad_date' WHEN coalesce(trim(r.language), '') = '' THEN 'no_language' ELSE 'bad_measure' END,
       CASE WHEN c.date IS NULL THEN r.start_date WHEN coalesce(trim(r.language), '') = '' THEN r.language ELSE r.occ END
FROM clean_occupancy_feed c JOIN occupancy_feed r ON c.source_file = r.source_file AND c.line_no = r.line_no
WHERE c.date IS NULL OR coalesce(trim(r.language), '') = '' OR c.occupancy IS NULL

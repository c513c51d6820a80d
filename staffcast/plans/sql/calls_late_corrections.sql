-- uses: clean_call_feed
-- Calls days sent by two or more exports: first and latest version.
SELECT date, language, media, location, level, count(DISTINCT source_file) AS n_files,
       arg_min(source_file, (exported_at, source_file, line_no)) AS first_file,
       min(exported_at) AS first_exported_at,
       arg_max(source_file, (exported_at, source_file, line_no)) AS latest_file,
       max(exported_at) AS latest_exported_at,
       arg_min_null(calls, (exported_at, source_file, line_no)) AS calls_first,
       arg_max_null(calls, (exported_at, source_file, line_no)) AS calls_latest
FROM clean_call_feed
WHERE date IS NOT NULL AND coalesce(language, '') <> ''
GROUP BY date, language, media, location, level
HAVING count(DISTINCT source_file) >= 2

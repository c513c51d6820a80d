-- Every calls-report line typed: day-first or ISO dates, numbers without ',' and '%'.
SELECT
  source_file, line_no, exported_at,
  CASE
    WHEN regexp_matches(trim(start_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
      THEN CAST(try_strptime(trim(start_date), '%Y-%m-%d') AS DATE)
    WHEN regexp_matches(trim(start_date), '^[0-9]{2}/[0-9]{2}/[0-9]{4}( [0-9]{2}:[0-9]{2})?$')
      THEN CAST(try_strptime(substr(trim(start_date), 1, 10), '%d/%m/%Y') AS DATE)
  END AS date,
  upper(trim(language)) AS language,
  trim(req_media) AS media,
  trim(usd) AS location,
  trim(level) AS level,
  CASE WHEN regexp_matches(trim(regexp_replace(abns, '[,%]', '', 'g')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
    THEN CAST(trim(regexp_replace(abns, '[,%]', '', 'g')) AS DOUBLE) END AS abns,
  CASE WHEN regexp_matches(trim(regexp_replace(calls, '[,%]', '', 'g')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
    THEN CAST(trim(regexp_replace(calls, '[,%]', '', 'g')) AS DOUBLE) END AS calls,
  CASE WHEN regexp_matches(trim(regexp_replace(q2, '[,%]', '', 'g')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
    THEN CAST(trim(regexp_replace(q2, '[,%]', '', 'g')) AS DOUBLE) END AS q2,
  CASE WHEN regexp_matches(trim(regexp_replace(loaded_aht, '[,%]', '', 'g')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
    THEN CAST(trim(regexp_replace(loaded_aht, '[,%]', '', 'g')) AS DOUBLE) END AS aht,
  CASE WHEN regexp_matches(trim(regexp_replace(abn_pct, '[,%]', '', 'g')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
    THEN CAST(trim(regexp_replace(abn_pct, '[,%]', '', 'g')) AS DOUBLE) END AS abn_pct,
  CASE WHEN regexp_matches(trim(regexp_replace(met, '[,%]', '', 'g')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
    THEN CAST(trim(regexp_replace(met, '[,%]', '', 'g')) AS DOUBLE) / 100.0 END AS met,
  CASE WHEN regexp_matches(trim(regexp_replace(missed, '[,%]', '', 'g')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
    THEN CAST(trim(regexp_replace(missed, '[,%]', '', 'g')) AS DOUBLE) / 100.0 END AS missed
FROM call_feed

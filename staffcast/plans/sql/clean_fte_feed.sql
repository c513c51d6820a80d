-- Every staffing-feed line typed.
SELECT
  source_file, line_no,
  CASE
    WHEN regexp_matches(trim(start_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
      THEN CAST(try_strptime(trim(start_date), '%Y-%m-%d') AS DATE)
    WHEN regexp_matches(trim(start_date), '^[0-9]{2}/[0-9]{2}/[0-9]{4}( [0-9]{2}:[0-9]{2})?$')
      THEN CAST(try_strptime(substr(trim(start_date), 1, 10), '%d/%m/%Y') AS DATE)
  END AS date,
  upper(trim(language)) AS language,
  CASE WHEN trim(location) = 'Non-USD' THEN 'Global' ELSE trim(location) END AS location,
  upper(substr(trim(agent_type), 1, 2)) AS level,
  CASE WHEN trim(product) = 'Video Dedicated' THEN 'VIDEO' ELSE trim(product) END AS product,
  CASE WHEN regexp_matches(trim(replace(weekly_ftes, ',', '')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
    THEN CAST(trim(replace(weekly_ftes, ',', '')) AS DOUBLE) END AS ftes
FROM fte_feed

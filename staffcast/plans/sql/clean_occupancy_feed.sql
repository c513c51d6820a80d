-- Every occupancy line typed; '82.5%' and '0.825' both give 0.825.
SELECT
  source_file, line_no,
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
  CASE
    WHEN contains(replace(trim(occ), ',', ''), '%') THEN
      CASE WHEN regexp_matches(trim(split_part(replace(trim(occ), ',', ''), '%', 1)), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
        THEN CAST(trim(split_part(replace(trim(occ), ',', ''), '%', 1)) AS DOUBLE) / 100.0 END
    WHEN regexp_matches(trim(replace(trim(occ), ',', '')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
      THEN CAST(trim(replace(trim(occ), ',', '')) AS DOUBLE)
  END AS occupancy
FROM occupancy_feed

-- Hybrid-minute shares per language line as fractions.
SELECT
  source_file, line_no, upper(trim(language)) AS language,
  CASE
    WHEN contains(trim(l4_hybrid_minutes_pct), '%') THEN
      CASE WHEN regexp_matches(trim(split_part(trim(l4_hybrid_minutes_pct), '%', 1)), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
        THEN CAST(trim(split_part(trim(l4_hybrid_minutes_pct), '%', 1)) AS DOUBLE) / 100.0 END
    WHEN regexp_matches(trim(l4_hybrid_minutes_pct), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
      THEN CAST(trim(l4_hybrid_minutes_pct) AS DOUBLE)
  END AS l4_share,
  CASE
    WHEN contains(trim(l5_hybrid_minutes_pct), '%') THEN
      CASE WHEN regexp_matches(trim(split_part(trim(l5_hybrid_minutes_pct), '%', 1)), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
        THEN CAST(trim(split_part(trim(l5_hybrid_minutes_pct), '%', 1)) AS DOUBLE) / 100.0 END
    WHEN regexp_matches(trim(l5_hybrid_minutes_pct), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
      THEN CAST(trim(l5_hybrid_minutes_pct) AS DOUBLE)
  END AS l5_share
FROM hybrid_feed

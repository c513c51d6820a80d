-- Planner cells as long numeric rows: label from columns 3-5, week from the header row.
SELECT v.file, v.sheet, v.row, v.col, l.label, l.metric,
       CASE WHEN regexp_matches(l.label, '^(USD|Global|Combined)( |$)')
            THEN regexp_extract(l.label, '^(USD|Global|Combined)( |$)', 1) END AS location,
       CASE WHEN contains(l.label, 'L3') THEN 'L3' WHEN contains(l.label, 'L4') THEN 'L4'
            WHEN contains(l.label, 'L5') THEN 'L5' END AS level,
       CASE WHEN contains(l.label, 'OLY') THEN 'OLY' WHEN contains(l.label, 'BOA') THEN 'BOA' END AS account,
       w.week_of, v.value
FROM (
  SELECT DISTINCT file, sheet, row, col,
         CAST(trim(replace(value, ',', '')) AS DOUBLE) AS value
  FROM planner_cells
  WHERE row >= 4 AND col >= 6
    AND regexp_matches(trim(replace(value, ',', '')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
) v
JOIN (
  SELECT file, sheet, row, label,
    CASE
      WHEN contains(label, 'Staffing Requirement (ADJUSTED FORECAST)') THEN 'Staffing Requirement (ADJUSTED FORECAST)'
      WHEN contains(label, 'Staffing Requirement (ORIGINAL FORECAST)') THEN 'Staffing Requirement (ORIGINAL FORECAST)'
      WHEN contains(label, 'Staffing Requirement Adjustment') THEN 'Staffing Requirement Adjustment'
      WHEN contains(label, 'Staffing Requirement (Variance)') THEN 'Staffing Requirement (Variance)'
      WHEN contains(label, 'Staffing Requirement (ACTUAL)') THEN 'Staffing Requirement (ACTUAL)'
      WHEN contains(label, 'Staffing (ACTUAL/FORECASTED)') THEN 'Staffing (ACTUAL/FORECASTED)'
      WHEN contains(label, 'STAFFING DIFFERENTIAL') THEN 'STAFFING DIFFERENTIAL'
      WHEN contains(label, 'OCC Assumptions') THEN 'OCC Assumptions'
      WHEN contains(label, 'Volume (ACTUAL)') THEN 'Volume (ACTUAL)'
      WHEN contains(label, 'Occupancy Rate') THEN 'Occupancy Rate'
      WHEN contains(label, 'AHT (ACTUAL)') THEN 'AHT (ACTUAL)'
      WHEN contains(label, 'Q2 Time') THEN 'Q2 Time'
      WHEN contains(label, 'Q4 Time') THEN 'Q4 Time'
    END AS metric
  FROM (
    SELECT file, sheet, row,
           concat_ws(' ',
             max(CASE WHEN col = 3 AND trim(value) <> '' THEN trim(value) END),
             max(CASE WHEN col = 4 AND trim(value) <> '' THEN trim(value) END),
             max(CASE WHEN col = 5 AND trim(value) <> '' THEN trim(value) END)) AS label
    FROM planner_cells WHERE row >= 4 AND col IN (3, 4, 5)
    GROUP BY file, sheet, row)
) l ON v.file = l.file AND v.sheet = l.sheet AND v.row = l.row
JOIN (
  SELECT DISTINCT file, sheet, col,
    CASE
      WHEN regexp_matches(trim(value), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?$')
        THEN CAST(try_strptime(substr(trim(value), 1, 10), '%Y-%m-%d') AS DATE)
      WHEN regexp_matches(trim(value), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
        THEN CAST(try_strptime(trim(value), '%m/%d/%Y') AS DATE)
    END AS week_of
  FROM planner_cells WHERE row = 3 AND col >= 6
) w ON v.file = w.file AND v.sheet = w.sheet AND v.col = w.col
WHERE l.metric IS NOT NULL AND w.week_of IS NOT NULL

-- uses: planner_long
-- Account planners: both accounts combined, weighted by each account's volume.
WITH w AS (
  SELECT file, week_of,
    sum(CASE WHEN label = 'Combined OLY Volume (ACTUAL)' THEN value END) AS v_oly,
    sum(CASE WHEN label = 'Combined BOA Volume (ACTUAL)' THEN value END) AS v_boa,
    sum(CASE WHEN label = 'Combined OLY AHT (ACTUAL)' THEN value END) AS a_oly,
    sum(CASE WHEN label = 'Combined BOA AHT (ACTUAL)' THEN value END) AS a_boa,
    sum(CASE WHEN label = 'OCC Assumptions (OLY):' THEN value END) AS o_oly,
    sum(CASE WHEN label = 'OCC Assumptions (BOA):' THEN value END) AS o_boa,
    sum(CASE WHEN label = 'OLY OLY Occupancy Rate' THEN value END) AS r_oly,
    sum(CASE WHEN label = 'BOA BOA Occupancy Rate' THEN value END) AS r_boa,
    sum(CASE WHEN label = 'OLY OLY Q4 Time' THEN value END) AS q_oly,
    sum(CASE WHEN label = 'BOA BOA Q4 Time' THEN value END) AS q_boa
  FROM planner_long
  WHERE starts_with(lower(file), 'csa') AND label IN (
    'Combined OLY Volume (ACTUAL)', 'Combined BOA Volume (ACTUAL)', 'Combined OLY AHT (ACTUAL)',
    'Combined BOA AHT (ACTUAL)', 'OCC Assumptions (OLY):', 'OCC Assumptions (BOA):', 'OLY OLY Occupancy Rate',
    'BOA BOA Occupancy Rate', 'OLY OLY Q4 Time', 'BOA BOA Q4 Time')
  GROUP BY file, week_of
)
SELECT file, week_of, v_oly + v_boa AS volume,
  CASE WHEN v_oly + v_boa <> 0 THEN (a_oly * v_oly + a_boa * v_boa) / (v_oly + v_boa) END AS aht,
  CASE WHEN v_oly + v_boa <> 0 THEN (o_oly * v_oly + o_boa * v_boa) / (v_oly + v_boa) END AS occ_assumption,
  CASE WHEN v_oly + v_boa <> 0 THEN (r_oly * v_oly + r_boa * v_boa) / (v_oly + v_boa) END AS occupancy_rate,
  CASE WHEN v_oly + v_boa <> 0 THEN (q_oly * v_oly + q_boa * v_boa) / (v_oly + v_boa) END AS q4_time
FROM w

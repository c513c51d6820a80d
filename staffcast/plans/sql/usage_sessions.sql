-- Sessions per user: a break after more than 195 idle seconds or after a logout.
WITH events AS (
  SELECT event_id, "user", ts, tool, is_end FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM usage_events) WHERE rn = 1
), flagged AS (
  SELECT *,
    CASE WHEN lag(ts) OVER w IS NULL OR lag(is_end) OVER w
           OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 195000000 THEN 1 ELSE 0 END AS brk
  FROM events WINDOW w AS (PARTITION BY "user" ORDER BY ts, event_id)
), numbered AS (
  SELECT *, sum(brk) OVER (PARTITION BY "user" ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS session_no
  FROM flagged
), sessions AS (
  SELECT "user", session_no, min(ts) AS started_at, arg_max(ts, (ts, event_id)) AS last_ts,
         arg_max(is_end, (ts, event_id)) AS last_end, count(*) AS events,
         coalesce(list_sort(list_distinct(list(tool) FILTER (WHERE tool IS NOT NULL))), []) AS tools_used
  FROM numbered GROUP BY "user", session_no
)
SELECT "user", CAST(session_no AS BIGINT) AS session_no, started_at,
       CASE WHEN last_end THEN last_ts ELSE last_ts + INTERVAL 195 SECOND END AS ended_at,
       CAST(floor((epoch_us(CASE WHEN last_end THEN last_ts ELSE last_ts + INTERVAL 195 SECOND END) - epoch_us(started_at)) / 1000000.0) AS BIGINT) AS seconds,
       events, tools_used,
       CASE WHEN last_end THEN 'manual' ELSE 'timeout' END AS end_reason
FROM sessions

-- Each usage event at its first arrival.
SELECT event_id, "user", ts, tool, is_end, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM usage_events) WHERE rn = 1

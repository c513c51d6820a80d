-- uses: usage_events_dedup
-- Each user's state at the latest event time.
WITH cutoff AS (SELECT max(ts) AS t FROM usage_events_dedup),
last AS (
  SELECT "user", max(ts) AS last_ts, arg_max(is_end, (ts, event_id)) AS last_end
  FROM usage_events_dedup, cutoff WHERE ts <= cutoff.t GROUP BY "user"
)
SELECT "user", last_ts, CAST(floor((epoch_us(cutoff.t) - epoch_us(last_ts)) / 1000000.0) AS BIGINT) AS idle_seconds,
       CASE WHEN last_end THEN 'ended'
            WHEN floor((epoch_us(cutoff.t) - epoch_us(last_ts)) / 1000000.0) <= 180 THEN 'active'
            WHEN floor((epoch_us(cutoff.t) - epoch_us(last_ts)) / 1000000.0) <= 195 THEN 'warned'
            ELSE 'expired' END AS status
FROM last, cutoff

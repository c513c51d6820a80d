-- uses: usage_events_dedup
-- Daily delivery profile: events, re-deliveries, late arrivals and the worst delay.
SELECT a.day, a.events, a.redeliveries, coalesce(l.late_events, 0) AS late_events, a.max_delay_seconds
FROM (SELECT CAST(ts AS DATE) AS day, count(DISTINCT event_id) AS events, count(*) - count(DISTINCT event_id) AS redeliveries,
             CAST(floor(max(epoch_us(received_at) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS max_delay_seconds
      FROM usage_events GROUP BY CAST(ts AS DATE)) a
LEFT JOIN (SELECT CAST(ts AS DATE) AS day, count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 600000000) AS late_events
           FROM usage_events_dedup GROUP BY CAST(ts AS DATE)) l ON a.day = l.day

-- uses: usage_sessions
-- Per user: sessions, time, logouts, first and last activity, tools ever used.
SELECT "user", count(*) AS sessions, sum(seconds) AS total_seconds, sum(seconds) / count(*) AS mean_seconds,
       count(*) FILTER (WHERE end_reason = 'manual') AS manual_ends, min(started_at) AS first_seen,
       max(ended_at) AS last_seen, list_sort(list_distinct(flatten(list(tools_used)))) AS tools
FROM usage_sessions GROUP BY "user"

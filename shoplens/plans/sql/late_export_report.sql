-- Per reporting day: stored rows, rows exported over 48 hours after the day's end, largest delay in hours.
WITH d AS (
    SELECT session_date,
           (epoch_us(exported_at) - (CAST(epoch(CAST(session_date AS TIMESTAMP)) AS BIGINT) + 86400 + 8 * 3600) * 1000000) / 3600000000.0 AS delay
    FROM ga_sessions
)
SELECT session_date, count(*) AS rows, count(*) FILTER (WHERE delay > 48) AS late_rows, max(delay) AS max_delay_hours
FROM d GROUP BY 1

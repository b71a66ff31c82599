-- Visitors with at least 20 sessions on one day or 1,000 sessions overall.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
),
per_day AS (SELECT fullVisitorId, session_date, count(*) AS n, count(totals.bounces) AS b FROM final GROUP BY 1, 2),
per_visitor AS (
    SELECT fullVisitorId, sum(n) AS sessions, max(n) AS max_daily, count(*) AS active_days, sum(b) AS bounced
    FROM per_day GROUP BY 1
)
SELECT fullVisitorId AS visitor_id, CAST(sessions AS BIGINT) AS sessions, max_daily, active_days,
       bounced / sessions AS bounce_share
FROM per_visitor WHERE max_daily >= 20 OR sessions >= 1000

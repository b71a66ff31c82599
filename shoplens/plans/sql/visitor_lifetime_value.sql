-- Per visitor: sessions, purchase sessions, transactions, revenue, first and last day, page views.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
)
SELECT fullVisitorId AS visitor_id, count(*) AS sessions, count(*) FILTER (WHERE totals.transactions >= 1) AS purchase_sessions,
       CAST(sum(totals.transactions) AS BIGINT) AS transactions, sum(totals.transactionRevenue) / 1000000.0 AS revenue,
       min(session_date) AS first_date, max(session_date) AS last_date, CAST(sum(totals.pageviews) AS BIGINT) AS pageviews
FROM final GROUP BY 1

-- Daily sessions, visits, page views, bounces, transactions and revenue per channel.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
)
SELECT session_date, channelGrouping AS channel, count(*) AS sessions, CAST(sum(totals.visits) AS BIGINT) AS visits,
       CAST(sum(totals.pageviews) AS BIGINT) AS pageviews, count(totals.bounces) AS bounces,
       CAST(sum(totals.transactions) AS BIGINT) AS transactions, sum(totals.transactionRevenue) / 1000000.0 AS revenue
FROM final GROUP BY 1, 2

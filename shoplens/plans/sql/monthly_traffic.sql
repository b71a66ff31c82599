-- Visits, page views and transactions per month of final sessions, January to March 2017.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
)
SELECT strftime(session_date, '%Y%m') AS month,
       CAST(sum(totals.visits) AS BIGINT) AS visits,
       CAST(sum(totals.pageviews) AS BIGINT) AS pageviews,
       CAST(sum(totals.transactions) AS BIGINT) AS transactions
FROM final
WHERE session_date BETWEEN DATE '2017-01-01' AND DATE '2017-03-31'
GROUP BY 1
ORDER BY 1

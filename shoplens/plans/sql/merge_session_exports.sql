-- Final sessions per reporting day.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
)
SELECT session_date, count(*) AS sessions, sum(totals.transactions)::BIGINT AS transactions, max(exported_at) AS last_exported_at
FROM final GROUP BY 1

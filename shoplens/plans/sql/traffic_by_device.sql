-- Monthly sessions, conversion rate and revenue per device category.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
),
agg AS (
    SELECT strftime(session_date, '%Y%m') AS month, device.deviceCategory AS device_category, count(*) AS sessions,
           count(*) FILTER (WHERE totals.transactions >= 1) AS converting,
           sum(totals.transactionRevenue) / 1000000.0 AS revenue
    FROM final GROUP BY 1, 2
)
SELECT month, device_category, sessions, converting, CASE WHEN sessions IS NULL OR sessions = 0 THEN NULL ELSE CAST((20000 * (converting)::HUGEINT + sessions) // (2 * (sessions)::HUGEINT) AS DOUBLE) / 100 END AS conversion_rate, revenue FROM agg

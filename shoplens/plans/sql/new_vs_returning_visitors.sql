-- Monthly sessions, bounce and conversion rates for new against returning visits.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
),
agg AS (
    SELECT strftime(session_date, '%Y%m') AS month,
           CASE WHEN totals.newVisits = 1 THEN 'new' ELSE 'returning' END AS visitor_type, count(*) AS sessions,
           count(totals.bounces) AS bounced, count(*) FILTER (WHERE totals.transactions >= 1) AS converted
    FROM final GROUP BY 1, 2
)
SELECT month, visitor_type, sessions, CASE WHEN sessions IS NULL OR sessions = 0 THEN NULL ELSE CAST((20000 * (bounced)::HUGEINT + sessions) // (2 * (sessions)::HUGEINT) AS DOUBLE) / 100 END AS bounce_rate, CASE WHEN sessions IS NULL OR sessions = 0 THEN NULL ELSE CAST((20000 * (converted)::HUGEINT + sessions) // (2 * (sessions)::HUGEINT) AS DOUBLE) / 100 END AS conversion_rate
FROM agg

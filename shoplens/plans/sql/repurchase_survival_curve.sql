-- Kaplan-Meier estimate of the share of buyers who have not bought again.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
),
buys AS (
    SELECT fullVisitorId, session_date, row_number() OVER (PARTITION BY fullVisitorId ORDER BY session_date) AS n FROM final WHERE totals.transactions >= 1
),
waits AS (
    SELECT coalesce(b.session_date, (SELECT max(session_date) FROM final)) - a.session_date AS days, b.session_date IS NOT NULL AS back
    FROM (SELECT * FROM buys WHERE n = 1) a LEFT JOIN (SELECT * FROM buys WHERE n = 2) b USING (fullVisitorId)
),
steps AS (
    SELECT days, (SELECT count(*) FROM waits w WHERE w.days >= d.days) AS at_risk, count(*) FILTER (WHERE back) AS repurchased FROM waits d GROUP BY days
)
SELECT days::BIGINT AS days, at_risk, repurchased, product(1 - repurchased / at_risk) OVER (ORDER BY days) AS still_waiting FROM steps WHERE repurchased > 0

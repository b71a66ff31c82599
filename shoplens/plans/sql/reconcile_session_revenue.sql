-- Final sessions whose stated revenue differs from the sum of their paid product rows.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
),
paid AS (
    SELECT f.fullVisitorId, f.visitId, sum(p.productRevenue) AS paid_revenue
    FROM final f, unnest(f.hits) AS u(h), unnest(h.product) AS v(p)
    WHERE p.productRevenue IS NOT NULL GROUP BY 1, 2
)
SELECT f.fullVisitorId, f.visitId, f.session_date, f.totals.transactionRevenue AS stated_revenue,
       CAST(p.paid_revenue AS BIGINT) AS paid_revenue, f.totals.transactionRevenue - CAST(p.paid_revenue AS BIGINT) AS difference
FROM final f LEFT JOIN paid p USING (fullVisitorId, visitId)
WHERE f.totals.transactionRevenue IS DISTINCT FROM p.paid_revenue

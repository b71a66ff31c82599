-- Sessions per month reaching checkout steps 1-3 and the share lost from the previous step.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
),
prows AS (
    SELECT f.fullVisitorId, f.visitId, f.session_date, strftime(f.session_date, '%Y%m') AS month, f.trafficSource.source AS source,
           h.hitNumber, h.eCommerceAction.action_type AS action_type, h.transaction.transactionId AS transaction_id,
           p.productSKU AS sku, p.v2ProductName AS name, p.productPrice AS price, p.productQuantity AS quantity,
           p.productRevenue AS revenue
    FROM final f, unnest(f.hits) AS u(h), unnest(h.product) AS v(p)
),
steps AS (
    SELECT DISTINCT strftime(f.session_date, '%Y%m') AS month, f.fullVisitorId, f.visitId, h.eCommerceAction.step AS step
    FROM final f, unnest(f.hits) AS u(h)
    WHERE h.eCommerceAction.action_type = '5' AND h.eCommerceAction.step IN (1, 2, 3)
),
months AS (SELECT DISTINCT month FROM steps),
grid AS (SELECT month, step FROM months, (VALUES (1), (2), (3)) AS t(step)),
counts AS (
    SELECT g.month, CAST(g.step AS BIGINT) AS step, count(s.visitId) AS sessions
    FROM grid g LEFT JOIN steps s ON s.month = g.month AND s.step = g.step GROUP BY 1, 2
)
SELECT month, step, sessions,
       CASE WHEN step = 1 OR lag(sessions) OVER (PARTITION BY month ORDER BY step) = 0 THEN NULL
            ELSE 1 - sessions / lag(sessions) OVER (PARTITION BY month ORDER BY step) END AS dropoff
FROM counts

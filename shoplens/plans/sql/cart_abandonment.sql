-- Per month: cart sessions, those without a paid product row, the rate and their cart value.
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
cart AS (
    SELECT DISTINCT f.fullVisitorId, f.visitId, strftime(f.session_date, '%Y%m') AS month
    FROM final f, unnest(f.hits) AS u(h) WHERE h.eCommerceAction.action_type = '3'
),
buying AS (SELECT DISTINCT fullVisitorId, visitId FROM prows WHERE revenue IS NOT NULL),
value AS (
    SELECT fullVisitorId, visitId, sum(price * quantity) AS v FROM prows WHERE action_type = '3' GROUP BY 1, 2
),
s AS (
    SELECT c.month, b.fullVisitorId IS NULL AS abandoned, value.v
    FROM cart c LEFT JOIN buying b USING (fullVisitorId, visitId) LEFT JOIN value USING (fullVisitorId, visitId)
),
agg AS (
    SELECT month, count(*) AS cart_sessions, count(*) FILTER (WHERE abandoned) AS abandoned,
           sum(v) FILTER (WHERE abandoned) AS value_micros
    FROM s GROUP BY 1
)
SELECT month, cart_sessions, abandoned, CASE WHEN cart_sessions IS NULL OR cart_sessions = 0 THEN NULL ELSE CAST((20000 * (abandoned)::HUGEINT + cart_sessions) // (2 * (cart_sessions)::HUGEINT) AS DOUBLE) / 100 END AS abandonment_rate,
       value_micros / 1000000.0 AS abandoned_value
FROM agg

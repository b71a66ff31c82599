-- Monthly views, carts and paid purchases with exact rates per traffic source.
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
c AS (
    SELECT month, source,
           count(CASE WHEN action_type = '2' THEN name END) AS v,
           count(CASE WHEN action_type = '3' THEN name END) AS a,
           count(CASE WHEN action_type = '6' AND revenue IS NOT NULL THEN name END) AS p
    FROM prows WHERE action_type IN ('2', '3', '6') GROUP BY 1, 2
)
SELECT month, source, v AS num_product_view, a AS num_add_to_cart, p AS num_purchase,
       CASE WHEN v IS NULL OR v = 0 THEN NULL ELSE CAST((20000 * (a)::HUGEINT + v) // (2 * (v)::HUGEINT) AS DOUBLE) / 100 END AS add_to_cart_rate, CASE WHEN v IS NULL OR v = 0 THEN NULL ELSE CAST((20000 * (p)::HUGEINT + v) // (2 * (v)::HUGEINT) AS DOUBLE) / 100 END AS purchase_rate
FROM c

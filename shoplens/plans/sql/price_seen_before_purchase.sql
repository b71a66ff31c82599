-- Paid product rows with the price at the visitor's latest earlier view of the same SKU.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
),
hits AS (SELECT fullVisitorId, visitStartTime, unnest(hits) AS h FROM final),
items AS (
    SELECT fullVisitorId, epoch_ms(visitStartTime * 1000 + coalesce(h.time, 0)) AS moment, h.eCommerceAction.action_type AS action, unnest(h.product) AS p FROM hits
),
views AS (
    SELECT fullVisitorId, p.productSKU AS sku, moment, min(p.productPrice) AS price FROM items
    WHERE action = '2' AND p.productSKU <> '(not set)' GROUP BY ALL
)
SELECT b.fullVisitorId AS visitor_id, b.moment AS purchased_at, b.p.productSKU AS product_sku, b.p.productPrice AS paid_price,
       v.moment AS viewed_at, v.price AS seen_price, b.p.productPrice - v.price AS price_change
FROM (SELECT * FROM items WHERE p.productRevenue IS NOT NULL) b
ASOF LEFT JOIN views v ON v.fullVisitorId = b.fullVisitorId AND v.sku = b.p.productSKU AND b.moment > v.moment

-- Paid rows per month and SKU whose price differs from the catalog list price.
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
j AS (
    SELECT month, sku, price, c.list_price_micros AS list_price
    FROM prows JOIN product_catalog c ON c.productSKU = prows.sku
    WHERE revenue IS NOT NULL AND c.list_price_micros IS NOT NULL
)
SELECT month, sku AS product_sku, count(*) AS rows, count(*) FILTER (WHERE price <> list_price) AS off_list,
       min(price) AS min_price, max(price) AS max_price, any_value(list_price) AS list_price
FROM j GROUP BY 1, 2 HAVING count(*) FILTER (WHERE price <> list_price) > 0

-- SKUs of product rows that are not in the catalog, with row counts and distinct names.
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
)
SELECT sku AS product_sku, count(*) AS product_rows, count(revenue) AS paid_rows, count(DISTINCT name) AS names
FROM prows WHERE NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.productSKU = prows.sku)
GROUP BY 1

-- Names on product rows that differ from the catalog name of their SKU, cosmetic or real.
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
SELECT sku AS product_sku, name AS seen_name, c.v2ProductName AS catalog_name, count(*) AS rows,
       lower(trim(name)) = lower(trim(c.v2ProductName)) AS cosmetic
FROM prows JOIN product_catalog c ON c.productSKU = prows.sku
WHERE name IS NOT NULL AND name <> c.v2ProductName
GROUP BY 1, 2, 3

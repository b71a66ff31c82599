-- Monthly paid revenue, units and rows per top-level catalog category.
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
SELECT month, coalesce(split_part(c.v2ProductCategory, '/', 1), '(unknown)') AS category,
       sum(revenue) / 1000000.0 AS revenue, CAST(sum(quantity) AS BIGINT) AS units, count(*) AS rows
FROM prows LEFT JOIN product_catalog c ON c.productSKU = prows.sku
WHERE revenue IS NOT NULL
GROUP BY 1, 2

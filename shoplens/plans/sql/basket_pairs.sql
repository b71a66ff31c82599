-- SKU pairs bought together in the same order, with the number of such orders.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
),
items AS (
    SELECT DISTINCT h.transaction.transactionId AS o, p.productSKU AS sku
    FROM final f, unnest(f.hits) AS u(h), unnest(h.product) AS v(p)
    WHERE h.eCommerceAction.action_type = '6' AND h.transaction.transactionId IS NOT NULL
      AND p.productSKU IS NOT NULL AND p.productRevenue IS NOT NULL
)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders
FROM items a JOIN items b ON a.o = b.o AND a.sku < b.sku
GROUP BY 1, 2

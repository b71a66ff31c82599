-- Rows and revenue of the five tables of the reporting mart.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
),
items AS (SELECT unnest(h.product, recursive := true) FROM (SELECT unnest(hits) AS h FROM final))
SELECT 'dim_visitor' AS table_name, count(*) AS rows, NULL::BIGINT AS revenue_micros FROM (SELECT DISTINCT fullVisitorId FROM final)
UNION ALL SELECT 'dim_source', count(*), NULL FROM (SELECT DISTINCT trafficSource.source, trafficSource.medium, trafficSource.campaign FROM final)
UNION ALL SELECT 'dim_product', count(*), NULL FROM (SELECT productSKU FROM items UNION SELECT productSKU FROM product_catalog)
UNION ALL SELECT 'fact_session', count(*), sum(totals.transactionRevenue)::BIGINT FROM final
UNION ALL SELECT 'fact_order_item', count(*), sum(productRevenue)::BIGINT FROM items WHERE productRevenue IS NOT NULL

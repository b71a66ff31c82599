-- Monthly named product views, add-to-carts and paid purchases per top-level catalog category, with exact rates.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
),
c AS (
    SELECT strftime(f.session_date, '%Y%m') AS month,
           coalesce(split_part(cat.v2ProductCategory, '/', 1), '(unknown)') AS category,
           count(CASE WHEN h.eCommerceAction.action_type = '2' THEN p.v2ProductName END) AS num_product_view,
           count(CASE WHEN h.eCommerceAction.action_type = '3' THEN p.v2ProductName END) AS num_add_to_cart,
           count(CASE WHEN h.eCommerceAction.action_type = '6' AND p.productRevenue IS NOT NULL THEN p.v2ProductName END) AS num_purchase
    FROM final f, unnest(f.hits) AS u(h), unnest(h.product) AS v(p)
    LEFT JOIN product_catalog cat ON cat.productSKU = p.productSKU
    WHERE h.eCommerceAction.action_type IN ('2', '3', '6')
    GROUP BY 1, 2
)
SELECT month, category, num_product_view, num_add_to_cart, num_purchase,
       CASE WHEN num_product_view = 0 THEN NULL
            ELSE CAST((20000 * num_add_to_cart::HUGEINT + num_product_view) // (2 * num_product_view::HUGEINT) AS DOUBLE) / 100 END AS add_to_cart_rate,
       CASE WHEN num_product_view = 0 THEN NULL
            ELSE CAST((20000 * num_purchase::HUGEINT + num_product_view) // (2 * num_product_view::HUGEINT) AS DOUBLE) / 100 END AS purchase_rate
FROM c

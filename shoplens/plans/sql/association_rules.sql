-- Single-item association rules for pairs in at least five orders, both directions.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
),
items AS (
    SELECT DISTINCT h.transaction.transactionId AS o, p.productSKU AS sku
    FROM final f, unnest(f.hits) AS u(h), unnest(h.product) AS v(p)
    WHERE h.eCommerceAction.action_type = '6' AND h.transaction.transactionId IS NOT NULL
      AND p.productSKU IS NOT NULL AND p.productRevenue IS NOT NULL
),
n AS (SELECT count(DISTINCT o) AS n FROM items),
per AS (SELECT sku, count(*) AS c FROM items GROUP BY 1),
pairs AS (
    SELECT a.sku AS x, b.sku AS y, count(*) AS together
    FROM items a JOIN items b ON a.o = b.o AND a.sku <> b.sku GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT x AS antecedent, y AS consequent, together AS orders, together / (SELECT n FROM n) AS support,
       together / pa.c AS confidence, (together / pa.c) / (pb.c / (SELECT n FROM n)) AS lift
FROM pairs JOIN per pa ON pa.sku = x JOIN per pb ON pb.sku = y

-- Quantities of all products paid for by the buyers of 'Falcon Ceramic Beanie', July 2017.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
),
paid AS (
    SELECT f.fullVisitorId, p.v2ProductName AS name, p.productQuantity AS quantity
    FROM final f, unnest(f.hits) AS u(h), unnest(h.product) AS v(p)
    WHERE f.session_date BETWEEN DATE '2017-07-01' AND DATE '2017-07-31' AND p.productRevenue IS NOT NULL
),
buyers AS (SELECT DISTINCT fullVisitorId FROM paid WHERE name = 'Falcon Ceramic Beanie')
SELECT name AS other_purchased_products, CAST(sum(quantity) AS BIGINT) AS quantity
FROM paid WHERE fullVisitorId IN (SELECT fullVisitorId FROM buyers)
GROUP BY 1

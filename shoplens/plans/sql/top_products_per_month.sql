-- Ten products by paid revenue per month, names trimmed and lower-cased.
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
per AS (
    SELECT month, lower(trim(name)) AS product, sum(revenue) AS micros
    FROM prows WHERE revenue IS NOT NULL AND name IS NOT NULL GROUP BY 1, 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY micros DESC, product ASC) AS rank FROM per)
SELECT month, CAST(rank AS INTEGER) AS rank, product, micros / 1000000.0 AS revenue FROM ranked WHERE rank <= 10

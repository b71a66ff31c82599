-- Paid revenue, share and rank of every normalised traffic source per month.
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
    SELECT month, coalesce(lower(trim(source)), '(none)') AS source, sum(revenue) AS micros
    FROM prows WHERE revenue IS NOT NULL GROUP BY 1, 2
)
SELECT month, source, micros / 1000000.0 AS revenue,
       CASE WHEN sum(micros) OVER (PARTITION BY month) = 0 THEN NULL ELSE micros / sum(micros) OVER (PARTITION BY month) END AS share,
       CAST(rank() OVER (PARTITION BY month ORDER BY micros DESC) AS INTEGER) AS rank
FROM per

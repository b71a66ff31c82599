-- Per month, sessions reaching view, cart, checkout and paid purchase at increasing hit numbers.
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
hits AS (
    SELECT f.fullVisitorId, f.visitId, h.hitNumber AS n, h.eCommerceAction.action_type AS a,
           coalesce(list_bool_or([p.productRevenue IS NOT NULL FOR p IN h.product]), false) AS paid
    FROM final f, unnest(f.hits) AS u(h)
    WHERE h.hitNumber IS NOT NULL
),
t1 AS (SELECT fullVisitorId, visitId, min(n) AS t1 FROM hits WHERE a = '2' GROUP BY 1, 2),
t2 AS (SELECT h.fullVisitorId, h.visitId, min(n) AS t2 FROM hits h JOIN t1 USING (fullVisitorId, visitId) WHERE a = '3' AND n > t1 GROUP BY 1, 2),
t3 AS (SELECT h.fullVisitorId, h.visitId, min(n) AS t3 FROM hits h JOIN t2 USING (fullVisitorId, visitId) WHERE a = '5' AND n > t2 GROUP BY 1, 2),
t4 AS (SELECT h.fullVisitorId, h.visitId, min(n) AS t4 FROM hits h JOIN t3 USING (fullVisitorId, visitId) WHERE a = '6' AND paid AND n > t3 GROUP BY 1, 2)
SELECT strftime(f.session_date, '%Y%m') AS month, count(*) AS sessions, count(t1) AS viewed, count(t2) AS carted,
       count(t3) AS checked_out, count(t4) AS purchased
FROM final f LEFT JOIN t1 USING (fullVisitorId, visitId) LEFT JOIN t2 USING (fullVisitorId, visitId)
     LEFT JOIN t3 USING (fullVisitorId, visitId) LEFT JOIN t4 USING (fullVisitorId, visitId)
GROUP BY 1

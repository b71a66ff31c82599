-- Page views per visitor with each qualifying session counted once, June and July 2017.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
),
flags AS (
    SELECT f.fullVisitorId, f.visitId, bool_or(p.productRevenue IS NOT NULL) AS has_paid,
           bool_or(p.productRevenue IS NULL) AS has_unpaid
    FROM final f, unnest(f.hits) AS u(h), unnest(h.product) AS v(p)
    GROUP BY 1, 2
),
s AS (
    SELECT strftime(f.session_date, '%Y%m') AS month, f.fullVisitorId, f.totals.pageviews AS pageviews,
           f.totals.transactions AS transactions, g.has_paid, g.has_unpaid
    FROM final f JOIN flags g USING (fullVisitorId, visitId)
    WHERE f.session_date BETWEEN DATE '2017-06-01' AND DATE '2017-07-31'
),
p1 AS (
    SELECT month, sum(pageviews) / count(DISTINCT fullVisitorId) AS a
    FROM s WHERE transactions >= 1 AND has_paid GROUP BY month
),
p2 AS (
    SELECT month, sum(pageviews) / count(DISTINCT fullVisitorId) AS b
    FROM s WHERE transactions IS NULL AND has_unpaid GROUP BY month
)
SELECT month, CAST(a AS DOUBLE) AS avg_pageviews_purchase, CAST(b AS DOUBLE) AS avg_pageviews_non_purchase
FROM p1 LEFT JOIN p2 USING (month)

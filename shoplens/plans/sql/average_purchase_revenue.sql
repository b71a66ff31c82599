-- Paid revenue per purchaser product row with non-NULL visits, rounded exactly to cents, July 2017.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
),
agg AS (
    SELECT strftime(f.session_date, '%Y%m') AS month, sum(p.productRevenue)::HUGEINT AS rev, count(f.totals.visits)::HUGEINT AS n
    FROM final f, unnest(f.hits) AS u(h), unnest(h.product) AS v(p)
    WHERE f.session_date BETWEEN DATE '2017-07-01' AND DATE '2017-07-31'
      AND f.totals.transactions >= 1 AND p.productRevenue IS NOT NULL
    GROUP BY 1
)
SELECT month,
       CASE WHEN n = 0 THEN NULL
            ELSE CAST((200 * abs(rev) + n * 1000000) // (2 * n * 1000000) AS DOUBLE) * sign(rev) / 100
       END AS avg_revenue_per_user
FROM agg

-- Transactions per purchasing visitor over paid product rows, July 2017.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
)
SELECT strftime(f.session_date, '%Y%m') AS month,
       CAST(sum(f.totals.transactions) / count(DISTINCT f.fullVisitorId) AS DOUBLE) AS avg_total_transactions_per_user
FROM final f, unnest(f.hits) AS u(h), unnest(h.product) AS v(p)
WHERE f.session_date BETWEEN DATE '2017-07-01' AND DATE '2017-07-31'
  AND f.totals.transactions >= 1 AND p.productRevenue IS NOT NULL
GROUP BY 1

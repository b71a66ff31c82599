-- Transactions per purchasing visitor with each purchasing session counted once, July 2017.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
),
buying AS (
    SELECT * FROM final f
    WHERE f.session_date BETWEEN DATE '2017-07-01' AND DATE '2017-07-31' AND f.totals.transactions >= 1
      AND EXISTS (SELECT 1 FROM unnest(f.hits) AS u(h), unnest(h.product) AS v(p) WHERE p.productRevenue IS NOT NULL)
)
SELECT strftime(session_date, '%Y%m') AS month,
       CAST(sum(totals.transactions) / count(DISTINCT fullVisitorId) AS DOUBLE) AS avg_total_transactions_per_user
FROM buying GROUP BY 1

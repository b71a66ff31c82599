-- Distinct visitors with a paid row for 'Falcon Ceramic Beanie', July 2017.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
)
SELECT DISTINCT f.fullVisitorId AS visitor_id
FROM final f, unnest(f.hits) AS u(h), unnest(h.product) AS v(p)
WHERE f.session_date BETWEEN DATE '2017-07-01' AND DATE '2017-07-31'
  AND p.v2ProductName = 'Falcon Ceramic Beanie' AND p.productRevenue IS NOT NULL

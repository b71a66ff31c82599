-- Paid product revenue per source by month and by Monday-based week, June 2017.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
),
paid AS (
    SELECT f.session_date, f.trafficSource.source AS source, p.productRevenue AS revenue
    FROM final f, unnest(f.hits) AS u(h), unnest(h.product) AS v(p)
    WHERE f.session_date BETWEEN DATE '2017-06-01' AND DATE '2017-06-30' AND p.productRevenue IS NOT NULL
)
SELECT 'month' AS time_type, strftime(session_date, '%Y%m') AS time, source, sum(revenue) / 1000000.0 AS revenue
FROM paid GROUP BY 1, 2, 3
UNION ALL
SELECT 'week' AS time_type, strftime(session_date, '%Y%W') AS time, source, sum(revenue) / 1000000.0 AS revenue
FROM paid GROUP BY 1, 2, 3

-- Visitors by month of first visit and the number active in each later month.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
),
vm AS (SELECT DISTINCT fullVisitorId, date_trunc('month', session_date) AS m FROM final),
c AS (SELECT fullVisitorId, m, min(m) OVER (PARTITION BY fullVisitorId) AS c FROM vm),
agg AS (
    SELECT strftime(c, '%Y%m') AS cohort, CAST(date_diff('month', c, m) AS INTEGER) AS months_since, count(*) AS active
    FROM c GROUP BY 1, 2
)
SELECT cohort, months_since, max(active) FILTER (WHERE months_since = 0) OVER (PARTITION BY cohort) AS cohort_size, active,
       active / max(active) FILTER (WHERE months_since = 0) OVER (PARTITION BY cohort) AS retention
FROM agg

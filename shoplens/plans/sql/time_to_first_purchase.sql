-- Per buyer: first visit, first purchase, sessions before it and whole days between.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
),
f AS (
    SELECT fullVisitorId, min(visitStartTime) AS first_visit,
           min(visitStartTime) FILTER (WHERE totals.transactions >= 1) AS first_purchase
    FROM final GROUP BY 1
)
SELECT f.fullVisitorId AS visitor_id, first_visit, first_purchase,
       (SELECT count(*) FROM final s WHERE s.fullVisitorId = f.fullVisitorId AND s.visitStartTime < f.first_purchase) AS sessions_before,
       CAST(floor((first_purchase - first_visit) / 86400) AS BIGINT) AS days
FROM f WHERE first_purchase IS NOT NULL

-- First-touch and last-touch (non-direct) source credit of purchase-session revenue within 30 days.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
),
s AS (
    SELECT fullVisitorId, visitId, visitStartTime AS start, trafficSource.source AS source, totals.transactionRevenue AS revenue
    FROM final
),
p AS (SELECT * FROM s WHERE revenue IS NOT NULL),
w AS (
    SELECT p.fullVisitorId, p.visitId AS pid, p.start AS pstart, p.source AS psource, p.revenue,
           s.visitId, s.start, s.source
    FROM p JOIN s ON s.fullVisitorId = p.fullVisitorId AND s.start BETWEEN p.start - 2592000 AND p.start
),
first_touch AS (
    SELECT fullVisitorId, pid, any_value(revenue) AS revenue, arg_min(struct_pack(s := source), (start, visitId)).s AS source
    FROM w GROUP BY 1, 2
),
last_touch AS (
    SELECT fullVisitorId, pid, any_value(revenue) AS revenue,
           coalesce(arg_max(struct_pack(s := source), (start, -visitId))
                    FILTER (WHERE (start, visitId) < (pstart, pid) AND (source IS NULL OR source <> '(direct)')),
                    struct_pack(s := any_value(psource))).s AS source
    FROM w GROUP BY 1, 2
)
SELECT 'first' AS model, source, count(*) AS purchases, sum(revenue) / 1000000.0 AS revenue FROM first_touch GROUP BY 1, 2
UNION ALL
SELECT 'last' AS model, source, count(*) AS purchases, sum(revenue) / 1000000.0 AS revenue FROM last_touch GROUP BY 1, 2

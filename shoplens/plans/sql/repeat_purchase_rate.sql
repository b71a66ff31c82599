-- Buyers per month of first purchase and the share buying again within 1 to 90 days.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
),
p AS (SELECT DISTINCT fullVisitorId, session_date FROM final WHERE totals.transactions >= 1),
f AS (SELECT fullVisitorId, min(session_date) AS first_day FROM p GROUP BY 1),
r AS (
    SELECT f.fullVisitorId, f.first_day,
           EXISTS (SELECT 1 FROM p WHERE p.fullVisitorId = f.fullVisitorId AND p.session_date > f.first_day
                   AND p.session_date <= f.first_day + 90) AS repeat
    FROM f
)
SELECT strftime(first_day, '%Y%m') AS month, count(*) AS buyers, count(*) FILTER (WHERE repeat) AS repeat_buyers,
       count(*) FILTER (WHERE repeat) / count(*) AS repeat_rate
FROM r GROUP BY 1

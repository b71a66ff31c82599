-- Nearest-rank median and 90th percentile and mean time on site per month and source.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
),
v AS (
    SELECT strftime(session_date, '%Y%m') AS month, trafficSource.source AS source, totals.timeOnSite AS t,
           row_number() OVER (PARTITION BY strftime(session_date, '%Y%m'), trafficSource.source ORDER BY totals.timeOnSite) AS r,
           count(*) OVER (PARTITION BY strftime(session_date, '%Y%m'), trafficSource.source) AS n
    FROM final WHERE totals.timeOnSite IS NOT NULL
)
SELECT month, source, any_value(n) AS sessions,
       CAST(min(t) FILTER (WHERE r >= ceil(0.5 * n)) AS BIGINT) AS p50,
       CAST(min(t) FILTER (WHERE r >= ceil(0.9 * n)) AS BIGINT) AS p90, avg(t) AS mean
FROM v GROUP BY 1, 2

-- Sessions per month and page-view bucket with their share of the month.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
),
b AS (
    SELECT strftime(session_date, '%Y%m') AS month,
           CASE WHEN totals.pageviews IS NULL OR totals.pageviews < 1 THEN '0'
                WHEN totals.pageviews = 1 THEN '1' WHEN totals.pageviews = 2 THEN '2'
                WHEN totals.pageviews <= 5 THEN '3-5' WHEN totals.pageviews <= 10 THEN '6-10'
                WHEN totals.pageviews <= 20 THEN '11-20' ELSE '21+' END AS bucket
    FROM final
)
SELECT month, bucket, count(*) AS sessions, count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM b GROUP BY 1, 2

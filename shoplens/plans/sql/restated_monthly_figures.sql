-- Monthly traffic recomputed from scratch for every later month end.
WITH ends AS (
    SELECT unnest(generate_series(date_trunc('month', min(exported_at))::DATE, date_trunc('month', max(exported_at))::DATE, INTERVAL 1 MONTH))::DATE + INTERVAL 1 MONTH AS as_of
    FROM ga_sessions
),
known AS (
    SELECT as_of, s.* FROM ends JOIN ga_sessions s ON s.exported_at < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, fullVisitorId, visitId ORDER BY exported_at DESC) = 1
)
SELECT strftime(session_date, '%Y%m') AS month, as_of::DATE AS as_of, count(*) AS sessions, sum(totals.visits)::BIGINT AS visits,
       sum(totals.pageviews)::BIGINT AS pageviews, sum(totals.transactions)::BIGINT AS transactions
FROM known GROUP BY 1, 2

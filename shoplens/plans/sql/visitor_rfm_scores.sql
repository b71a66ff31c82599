-- Buyers scored 1-5 on recency, frequency and monetary value by the share of buyers strictly worse.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
),
last AS (SELECT max(session_date) AS d FROM final),
b AS (
    SELECT fullVisitorId, CAST((SELECT d FROM last) - max(session_date) AS INTEGER) AS recency_days, count(*) AS frequency,
           coalesce(sum(totals.transactionRevenue), 0) AS micros
    FROM final WHERE totals.transactions >= 1 GROUP BY 1
),
n AS (SELECT count(*) AS n FROM b)
SELECT b.fullVisitorId AS visitor_id, recency_days, frequency, micros / 1000000.0 AS monetary,
       CAST(least(5, 1 + floor(5 * (SELECT count(*) FROM b o WHERE o.recency_days > b.recency_days) / (SELECT n FROM n))) AS INTEGER) AS r_score,
       CAST(least(5, 1 + floor(5 * (SELECT count(*) FROM b o WHERE o.frequency < b.frequency) / (SELECT n FROM n))) AS INTEGER) AS f_score,
       CAST(least(5, 1 + floor(5 * (SELECT count(*) FROM b o WHERE o.micros < b.micros) / (SELECT n FROM n))) AS INTEGER) AS m_score
FROM b

-- Monthly traffic and funnel of sessions cut from the hit log after gaps of more than 30 minutes.
WITH hits AS (SELECT * FROM hit_log QUALIFY row_number() OVER (PARTITION BY hit_uuid ORDER BY received_at) = 1),
cuts AS (
    SELECT *, coalesce(hit_ts - lag(hit_ts) OVER (PARTITION BY client_id ORDER BY hit_ts) > INTERVAL 30 MINUTE, true) AS starts FROM hits
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY client_id ORDER BY hit_ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM cuts
),
sessions AS (
    SELECT strftime(min(hit_ts) - INTERVAL 8 HOUR, '%Y%m') AS month, count(*) FILTER (WHERE hit_type = 'PAGE') AS pageviews,
           nullif(count(DISTINCT transaction_id), 0) AS transactions,
           count(*) FILTER (WHERE product_name IS NOT NULL AND action_type = '2') AS views,
           count(*) FILTER (WHERE product_name IS NOT NULL AND action_type = '3') AS adds,
           count(*) FILTER (WHERE product_name IS NOT NULL AND action_type = '6' AND revenue_micros IS NOT NULL) AS purchases
    FROM numbered GROUP BY client_id, session
)
SELECT month, count(*) AS visits, sum(pageviews)::BIGINT AS pageviews, sum(transactions)::BIGINT AS transactions,
       sum(views)::BIGINT AS num_product_view, sum(adds)::BIGINT AS num_add_to_cart, sum(purchases)::BIGINT AS num_purchase
FROM sessions GROUP BY 1

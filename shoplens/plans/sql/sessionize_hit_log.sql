-- Visits of the deduplicated hit log per client, split at gaps over 30 minutes.
WITH h AS (SELECT * FROM hit_log QUALIFY row_number() OVER (PARTITION BY hit_uuid ORDER BY received_at) = 1),
g AS (
    SELECT *, lag(hit_ts) OVER (PARTITION BY client_id ORDER BY hit_ts) AS prev FROM h
),
s AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(hit_ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY client_id ORDER BY hit_ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit
    FROM g
)
SELECT client_id, min(hit_ts) AS visit_start, max(hit_ts) AS visit_end, count(*) AS hits,
       count(*) FILTER (WHERE hit_type = 'PAGE') AS pageviews,
       arg_min(struct_pack(s := source), (hit_ts, hit_uuid)) FILTER (WHERE source IS NOT NULL).s AS source,
       arg_min(struct_pack(m := medium), (hit_ts, hit_uuid)) FILTER (WHERE source IS NOT NULL).m AS medium,
       CAST(sum(revenue_micros) AS BIGINT) AS revenue_micros, count(DISTINCT transaction_id) AS transactions
FROM s GROUP BY client_id, visit

-- Per UTC day of hit time: rows, distinct hits, resent copies, late hits and the largest delay in hours.
WITH h AS (
    SELECT hit_uuid, count(*) AS copies, min(received_at) AS received_at, arg_min(hit_ts, received_at) AS hit_ts
    FROM hit_log GROUP BY 1
),
d AS (SELECT *, (epoch_us(received_at) - epoch_us(hit_ts)) / 3600000000.0 AS delay FROM h)
SELECT CAST(timezone('UTC', hit_ts) AS DATE) AS day, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_hits,
       CAST(sum(copies) - count(*) AS BIGINT) AS resent, count(*) FILTER (WHERE delay > 2) AS late, max(delay) AS max_delay_hours
FROM d GROUP BY 1

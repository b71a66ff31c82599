-- Stored rows breaking each of the five consistency rules.
WITH s AS (
    SELECT *, coalesce(list_bool_or([coalesce(list_bool_or([p.productRevenue IS NOT NULL FOR p IN h.product]), false) FOR h IN hits]), false) AS paid
    FROM ga_sessions
)
SELECT 'date_mismatch' AS rule, count(*) FILTER (WHERE date <> strftime(session_date, '%Y%m%d')) AS violations FROM s
UNION ALL SELECT 'hits_missing', count(*) FILTER (WHERE (hits IS NULL OR len(hits) = 0) AND totals.hits > 0) FROM s
UNION ALL SELECT 'hit_count', count(*) FILTER (WHERE hits IS NOT NULL AND len(hits) <> totals.hits) FROM s
UNION ALL SELECT 'ghost_transaction', count(*) FILTER (WHERE totals.transactions >= 1 AND NOT paid) FROM s
UNION ALL SELECT 'bounce_multi_hit', count(*) FILTER (WHERE totals.bounces IS NOT NULL AND totals.hits > 1) FROM s

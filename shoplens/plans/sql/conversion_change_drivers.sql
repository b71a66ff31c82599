-- Monthly change in conversion rate by channel: effects of the mix and of the rates.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
),
counts AS (
    SELECT date_trunc('month', session_date)::DATE AS month, channelGrouping AS channel, count(*) AS sessions,
           100.0::DOUBLE * count(*) FILTER (WHERE totals.transactions >= 1) / count(*) AS rate
    FROM final GROUP BY 1, 2
),
months AS (SELECT month, sum(sessions) AS total FROM counts GROUP BY 1),
pairs AS (
    SELECT m.month, m.total, p.month AS old_month, p.total AS old_total FROM months m JOIN months p ON p.month = m.month - INTERVAL 1 MONTH
),
sides AS (
    SELECT p.month, c.channel, coalesce(n.sessions, 0) AS sessions, n.rate, coalesce(n.sessions / total, 0) AS share, coalesce(o.sessions / old_total, 0) AS old_share,
           coalesce(n.rate, o.rate) AS new_rate, coalesce(o.rate, n.rate) AS old_rate
    FROM pairs p
    JOIN (SELECT DISTINCT month, channel FROM counts) c0 ON c0.month IN (p.month, p.old_month)
    JOIN LATERAL (SELECT c0.channel) c ON true
    LEFT JOIN counts n ON n.month = p.month AND n.channel IS NOT DISTINCT FROM c.channel
    LEFT JOIN counts o ON o.month = p.old_month AND o.channel IS NOT DISTINCT FROM c.channel
)
SELECT DISTINCT strftime(month, '%Y%m') AS month, channel, sessions, round(rate, 4) AS conversion_rate,
       round((share - old_share) * (new_rate + old_rate) / 2, 4) AS mix_effect, round((new_rate - old_rate) * (share + old_share) / 2, 4) AS rate_effect
FROM sides

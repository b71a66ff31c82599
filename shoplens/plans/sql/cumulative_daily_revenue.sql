-- Daily revenue over the full calendar span with year-to-date total and trailing 7-day mean.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
),
daily AS (SELECT session_date AS day, coalesce(sum(totals.transactionRevenue), 0) AS micros FROM final GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily),
filled AS (SELECT cal.day, coalesce(daily.micros, 0) AS micros FROM cal LEFT JOIN daily USING (day))
SELECT day, micros / 1000000.0 AS revenue,
       sum(micros) OVER (PARTITION BY year(day) ORDER BY day) / 1000000.0 AS ytd,
       sum(micros) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 1000000.0
         / count(*) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM filled

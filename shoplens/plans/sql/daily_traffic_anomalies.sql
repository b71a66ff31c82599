-- Days whose session count is more than three population standard deviations from the previous 28 days.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
),
daily AS (SELECT session_date AS day, count(*) AS sessions FROM final GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily),
filled AS (SELECT cal.day, coalesce(daily.sessions, 0) AS sessions FROM cal LEFT JOIN daily USING (day)),
scored AS (
    SELECT day, sessions,
           count(*) OVER w AS n, avg(sessions) OVER w AS mean, stddev_pop(sessions) OVER w AS sd
    FROM filled WINDOW w AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT day, sessions, mean, sd, CASE WHEN sd <> 0 THEN (sessions - mean) / sd END AS z
FROM scored WHERE n = 28 AND sd <> 0 AND abs((sessions - mean) / sd) > 3

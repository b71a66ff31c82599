-- Per session_date: stored rows, rows passing validation and rows quarantined.
SELECT session_date, count(*) AS rows_read,
       count(*) FILTER (WHERE fullVisitorId IS NOT NULL AND visitId IS NOT NULL AND session_date IS NOT NULL
                        AND date = strftime(session_date, '%Y%m%d')) AS rows_written,
       count(*) FILTER (WHERE NOT (fullVisitorId IS NOT NULL AND visitId IS NOT NULL AND session_date IS NOT NULL
                        AND coalesce(date = strftime(session_date, '%Y%m%d'), false))) AS rows_quarantined
FROM ga_sessions GROUP BY 1

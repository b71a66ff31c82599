-- Day, month and Monday-based week labels of every session_date present.
SELECT DISTINCT strftime(session_date, '%Y%m%d') AS date, strftime(session_date, '%Y%m') AS month,
       strftime(session_date, '%Y%W') AS week
FROM ga_sessions

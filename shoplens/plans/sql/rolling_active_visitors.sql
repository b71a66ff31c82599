-- Distinct visitors on each day present, over 7 and over 28 days ending that day.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
),
days AS (SELECT DISTINCT session_date FROM final),
act AS (SELECT DISTINCT fullVisitorId, session_date AS d FROM final)
SELECT days.session_date,
       count(DISTINCT fullVisitorId) FILTER (WHERE d = days.session_date) AS dau,
       count(DISTINCT fullVisitorId) FILTER (WHERE d > days.session_date - 7) AS wau,
       count(DISTINCT fullVisitorId) AS mau
FROM days JOIN act ON act.d BETWEEN days.session_date - 27 AND days.session_date
GROUP BY 1

-- Hits and distinct sessions per ISO weekday of the session day and local hit hour.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
)
SELECT CAST(isodow(f.session_date) AS INTEGER) AS weekday, h.hour AS hour, count(*) AS hits,
       count(DISTINCT (f.fullVisitorId, f.visitId)) AS sessions
FROM final f, unnest(f.hits) AS u(h)
WHERE h.hour IS NOT NULL
GROUP BY 1, 2

-- Moves from one page path to the next PAGE hit within a session.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
),
ph AS (
    SELECT f.fullVisitorId, f.visitId, h.hitNumber, h.page.pagePath AS path
    FROM final f, unnest(f.hits) AS u(h) WHERE h.type = 'PAGE' AND h.hitNumber IS NOT NULL
),
t AS (
    SELECT fullVisitorId, visitId, path AS from_page,
           lead(path) OVER (PARTITION BY fullVisitorId, visitId ORDER BY hitNumber, path NULLS FIRST) AS to_page,
           lead(hitNumber) OVER (PARTITION BY fullVisitorId, visitId ORDER BY hitNumber, path NULLS FIRST) AS nxt
    FROM ph
)
SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT (fullVisitorId, visitId)) AS sessions
FROM t WHERE nxt IS NOT NULL GROUP BY 1, 2

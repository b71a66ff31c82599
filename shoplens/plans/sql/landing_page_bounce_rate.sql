-- Sessions, bounces and bounce rate per landing page path.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
),
l AS (
    SELECT f.fullVisitorId, f.visitId, any_value(f.totals.bounces) AS bounces,
           arg_min(struct_pack(p := h.page.pagePath), (h.hitNumber, h.page.pagePath)).p AS landing_page
    FROM final f, unnest(f.hits) AS u(h)
    WHERE h.type = 'PAGE' AND h.hitNumber IS NOT NULL
    GROUP BY 1, 2
),
agg AS (SELECT landing_page, count(*) AS sessions, count(bounces) AS bounces FROM l GROUP BY 1)
SELECT landing_page, sessions, bounces, CASE WHEN sessions IS NULL OR sessions = 0 THEN NULL ELSE CAST((20000 * (bounces)::HUGEINT + sessions) // (2 * (sessions)::HUGEINT) AS DOUBLE) / 100 END AS bounce_rate FROM agg

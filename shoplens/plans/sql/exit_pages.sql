-- Sessions ending on each page path, page views of the path and the exit rate.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
),
ph AS (
    SELECT f.fullVisitorId, f.visitId, h.hitNumber, h.page.pagePath AS path
    FROM final f, unnest(f.hits) AS u(h) WHERE h.type = 'PAGE'
),
e AS (
    SELECT fullVisitorId, visitId, arg_max(struct_pack(p := path), (hitNumber, path)).p AS page_path
    FROM ph WHERE hitNumber IS NOT NULL GROUP BY 1, 2
),
x AS (SELECT page_path, count(*) AS exits FROM e GROUP BY 1),
v AS (SELECT path, count(*) AS pageviews FROM ph GROUP BY 1)
SELECT x.page_path, exits, pageviews, CASE WHEN pageviews IS NULL OR pageviews = 0 THEN NULL ELSE CAST((20000 * (exits)::HUGEINT + pageviews) // (2 * (pageviews)::HUGEINT) AS DOUBLE) / 100 END AS exit_rate
FROM x LEFT JOIN v ON v.path IS NOT DISTINCT FROM x.page_path

-- One row per hit of the final sessions.
WITH final AS (
    SELECT * FROM ga_sessions
    QUALIFY row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY exported_at DESC) = 1
)
SELECT f.fullVisitorId AS visitor_id, f.visitId AS visit_id, f.date, h.hitNumber AS hit_number,
       h.eCommerceAction.action_type AS action_type, h.type AS hit_type
FROM final f, unnest(f.hits) AS u(h)

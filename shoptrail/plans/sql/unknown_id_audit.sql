SELECT kind, unknown_id, count(*) AS mentions, count(DISTINCT session_id) AS sessions,
    min(action_time) AS first_seen, max(action_time) AS last_seen
FROM (
    SELECT 'user' AS kind, user_id AS unknown_id, session_id, action_time
    FROM valid_actions ANTI JOIN user_info USING (user_id) WHERE user_id IS NOT NULL
    UNION ALL
    SELECT 'product', product_id, session_id, action_time
    FROM product_events ANTI JOIN product_info USING (product_id)
)
GROUP BY kind, unknown_id

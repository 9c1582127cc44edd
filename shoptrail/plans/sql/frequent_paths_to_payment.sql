-- Patterns grow one page at a time from their earliest end in each session.
WITH RECURSIVE payers AS (
    SELECT session_id, min(action_time) AS paid_at
    FROM valid_actions
    WHERE pay_category_ids IS NOT NULL
    GROUP BY session_id
), lead_ups AS (
    SELECT DISTINCT session_id, page_id, action_time
    FROM valid_actions JOIN payers USING (session_id)
    WHERE page_id IS NOT NULL AND action_time < paid_at
), shown AS (
    SELECT session_id, []::BIGINT[] AS pattern, '-infinity'::TIMESTAMP AS ends_at FROM payers
    UNION ALL
    SELECT * FROM (
        SELECT session_id, list_append(pattern, page_id) AS longer, min(action_time)
        FROM shown JOIN lead_ups USING (session_id)
        WHERE action_time > ends_at AND len(pattern) < 5
        GROUP BY ALL
    )
    QUALIFY 5 * count(*) OVER (PARTITION BY longer) >= (SELECT count(*) FROM payers)
)
SELECT array_to_string(pattern, '>') AS pattern_pages, len(pattern)::INT AS pattern_length,
    count(*) AS sessions
FROM shown
WHERE len(pattern) >= 2
GROUP BY pattern

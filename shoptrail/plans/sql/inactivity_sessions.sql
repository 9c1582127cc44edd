WITH pauses AS (
    SELECT user_id, session_id, action_time,
        date_diff('second', lag(action_time) OVER by_time, action_time) AS pause
    FROM valid_actions
    WHERE user_id IS NOT NULL
    WINDOW by_time AS (PARTITION BY user_id ORDER BY action_time)
), numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > 1800)
        OVER (PARTITION BY user_id ORDER BY action_time) AS visit_no
    FROM pauses
)
SELECT user_id, visit_no::INT AS visit_no, min(action_time) AS start_time,
    max(action_time) AS end_time, count(*) AS step_length,
    count(DISTINCT session_id) AS upstream_sessions
FROM numbered
GROUP BY ALL

SELECT start_time::DATE AS start_date,
    count(*) FILTER (expired) AS archived_sessions,
    sum(if(expired, step_length, 0))::BIGINT AS archived_steps,
    sum(if(expired, visit_length, 0))::BIGINT AS archived_seconds,
    count(*) FILTER (NOT expired) AS live_sessions,
    sum(if(expired, 0, step_length))::BIGINT AS live_actions
FROM all_sessions
JOIN (SELECT session_id, max(action_date) < '2025-03-17' AS expired FROM valid_actions GROUP BY 1)
    USING (session_id)
GROUP BY 1

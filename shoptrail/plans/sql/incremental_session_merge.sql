SELECT session_id, min(user_id) AS user_id, min(action_time) AS start_time,
    max(action_time) AS end_time,
    date_diff('second', min(action_time), max(action_time)) AS visit_length,
    count(*) AS step_length, count(DISTINCT search_keyword) AS keyword_count,
    count(DISTINCT click_category_id) AS category_count,
    max(CASE WHEN action_date < '2025-03-10' THEN 1 WHEN action_date < '2025-03-17' THEN 2
        WHEN action_date < '2025-03-24' THEN 3 ELSE 4 END) AS last_run
FROM valid_actions
GROUP BY session_id

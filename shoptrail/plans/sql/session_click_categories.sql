SELECT session_id, click_category_id, count(*) AS actions, min(action_time) AS first_time
FROM valid_actions
WHERE click_category_id IS NOT NULL
GROUP BY ALL

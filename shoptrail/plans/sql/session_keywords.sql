SELECT session_id, search_keyword, count(*) AS actions, min(action_time) AS first_time
FROM valid_actions
WHERE search_keyword IS NOT NULL
GROUP BY ALL

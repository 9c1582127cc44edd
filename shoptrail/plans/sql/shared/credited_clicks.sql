SELECT c.session_id, c.action_time, c.click_category_id AS category_id, s.search_keyword
FROM (SELECT * FROM valid_actions WHERE click_category_id IS NOT NULL) c
ASOF JOIN (
    SELECT session_id, action_time, max(search_keyword) AS search_keyword
    FROM valid_actions WHERE search_keyword IS NOT NULL
    GROUP BY ALL
) s ON c.session_id = s.session_id AND c.action_time >= s.action_time

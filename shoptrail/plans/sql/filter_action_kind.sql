SELECT kind, session_id, action_time, user_id, page_id
FROM (
    SELECT 'search' AS kind, * FROM valid_actions WHERE search_keyword IS NOT NULL
    UNION ALL SELECT 'click', * FROM valid_actions WHERE click_category_id IS NOT NULL
    UNION ALL SELECT 'order', * FROM valid_actions WHERE order_category_ids IS NOT NULL
    UNION ALL SELECT 'pay', * FROM valid_actions WHERE pay_category_ids IS NOT NULL
)

SELECT session_id, action_date, action_time, 'click' AS kind, click_category_id AS category_id
FROM valid_actions WHERE click_category_id IS NOT NULL
UNION ALL
SELECT session_id, action_date, action_time, 'order', unnest(order_category_ids) FROM valid_actions
UNION ALL
SELECT session_id, action_date, action_time, 'pay', unnest(pay_category_ids) FROM valid_actions

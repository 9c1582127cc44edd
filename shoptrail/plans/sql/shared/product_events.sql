SELECT session_id, user_id, action_time, 'click' AS kind, click_product_id AS product_id
FROM valid_actions WHERE click_product_id IS NOT NULL
UNION ALL
SELECT session_id, user_id, action_time, 'order', unnest(order_product_ids) FROM valid_actions
UNION ALL
SELECT session_id, user_id, action_time, 'pay', unnest(pay_product_ids) FROM valid_actions

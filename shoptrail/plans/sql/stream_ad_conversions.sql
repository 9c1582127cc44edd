SELECT message_id, user_id, ad_id, click_time
FROM valid_clicks c
SEMI JOIN (SELECT * FROM valid_actions WHERE order_category_ids IS NOT NULL) o
    ON o.user_id = c.user_id AND action_time BETWEEN click_time AND click_time + INTERVAL 30 MINUTE

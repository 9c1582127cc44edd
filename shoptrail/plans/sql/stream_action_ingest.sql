SELECT action_date, count(*) AS action_count, count(DISTINCT session_id) AS sessions,
    count(search_keyword) AS search_count, count(click_category_id) AS click_count,
    count(order_category_ids) AS order_count, count(pay_category_ids) AS pay_count
FROM valid_actions
GROUP BY action_date

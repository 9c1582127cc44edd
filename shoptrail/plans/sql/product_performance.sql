SELECT product_id, product_status,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'pay') AS pay_count,
    count(DISTINCT user_id) FILTER (kind = 'pay') AS buyers,
    max(action_time) FILTER (kind = 'pay') AS last_paid_at
FROM current_products LEFT JOIN product_events USING (product_id)
GROUP BY ALL

SELECT o.user_id, o.action_time AS order_time, o.product_id, min(p.action_time) AS paid_at
FROM product_events o
LEFT JOIN (SELECT * FROM product_events WHERE kind = 'pay') p
    ON p.user_id = o.user_id AND p.product_id = o.product_id AND p.action_time >= o.action_time
WHERE o.kind = 'order' AND o.user_id IS NOT NULL
GROUP BY o.user_id, o.action_time, o.product_id
HAVING paid_at IS NULL OR date_diff('second', o.action_time, paid_at) > 86400

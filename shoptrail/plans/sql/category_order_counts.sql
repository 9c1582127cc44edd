SELECT category_id, count(*) AS order_count FROM category_events WHERE kind = 'order' GROUP BY ALL

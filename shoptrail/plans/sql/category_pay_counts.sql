SELECT category_id, count(*) AS pay_count FROM category_events WHERE kind = 'pay' GROUP BY ALL

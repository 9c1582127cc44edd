SELECT category_id, count(*) AS click_count FROM category_events WHERE kind = 'click' GROUP BY ALL

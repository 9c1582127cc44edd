SELECT DISTINCT category_id FROM category_events

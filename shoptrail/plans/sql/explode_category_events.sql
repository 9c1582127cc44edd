SELECT session_id, action_time, kind, category_id FROM category_events

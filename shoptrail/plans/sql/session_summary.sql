SELECT session_id, user_id, start_time, end_time, visit_length, step_length,
    coalesce(array_to_string(keywords, ','), '') AS search_keywords,
    coalesce(array_to_string(categories, ','), '') AS click_category_ids
FROM all_sessions

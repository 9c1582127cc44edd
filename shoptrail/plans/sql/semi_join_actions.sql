SELECT session_id, action_time, user_id, page_id, search_keyword, click_category_id,
    click_product_id
FROM dated_actions
WHERE session_id IN (SELECT session_id FROM age_cohort WHERE list_has_any(keywords, ['lamp', '台灯']))

SELECT session_id, min(user_id) AS user_id,
    min(action_time) AS start_time, max(action_time) AS end_time,
    date_diff('second', min(action_time), max(action_time)) AS visit_length,
    count(*) AS step_length,
    list_sort(list_distinct(list(search_keyword))) AS keywords,
    list_sort(list_distinct(list(click_category_id))) AS categories,
    count(pay_category_ids) > 0 AS paid
FROM valid_actions
GROUP BY session_id

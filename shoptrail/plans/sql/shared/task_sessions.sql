SELECT task_id, start_date, end_date, session_id, start_time, step_length
FROM (
    SELECT task_id, session_id, min(user_id) AS user_id, min(action_time) AS start_time,
        count(*) AS step_length,
        list(DISTINCT search_keyword) AS keywords, list(DISTINCT click_category_id) AS categories
    FROM valid_tasks JOIN valid_actions ON action_date BETWEEN start_date AND end_date
    GROUP BY task_id, session_id
) s
JOIN user_profiles p USING (user_id)
JOIN valid_tasks t USING (task_id)
WHERE (start_age IS NULL OR end_age IS NULL OR age BETWEEN start_age AND end_age)
    AND (t.sex IS NULL OR t.sex = p.sex)
    AND (professionals IS NULL OR list_contains(professionals, professional))
    AND (cities IS NULL OR list_contains(cities, city))
    AND (t.keywords IS NULL OR list_has_any(t.keywords, s.keywords))
    AND (t.categories IS NULL OR list_has_any(t.categories, s.categories))

-- The sessions over the usual reporting dates whose user has a profile.
SELECT s.*, age, professional, sex, city
FROM (
    SELECT session_id, min(user_id) AS user_id, min(action_time) AS start_time,
        date_diff('second', min(action_time), max(action_time)) AS visit_length,
        count(*) AS step_length,
        list(DISTINCT search_keyword) AS keywords, list(DISTINCT click_category_id) AS categories
    FROM dated_actions
    GROUP BY session_id
) s
JOIN user_profiles USING (user_id)

SELECT start_time::DATE AS start_date, landing_page, count(*) AS sessions,
    count(*) FILTER (step_length = 1) AS bounces, count(*) FILTER (paid) AS paying_sessions,
    list_sort(list(visit_length))[(count(*) + 1) // 2] AS median_visit_length
FROM all_sessions
JOIN (
    SELECT session_id, first(page_id ORDER BY action_time, page_id) AS landing_page
    FROM valid_actions
    WHERE page_id IS NOT NULL
    GROUP BY session_id
) USING (session_id)
GROUP BY start_date, landing_page

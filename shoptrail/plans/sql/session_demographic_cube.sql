SELECT grouping(sex, professional, city)::INT AS rolled_up, sex, professional, city,
    count(*) AS sessions, count(DISTINCT user_id) AS user_count,
    count(*) FILTER (paid) AS paying_sessions,
    avg(visit_length) AS avg_visit_length, avg(step_length) AS avg_step_length
FROM all_sessions JOIN user_profiles USING (user_id)
GROUP BY CUBE (sex, professional, city)
HAVING count(*) > 0

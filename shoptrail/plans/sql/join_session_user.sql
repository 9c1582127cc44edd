SELECT session_id, user_id, start_time, visit_length, step_length, age, professional, sex, city
FROM all_sessions JOIN user_profiles USING (user_id)

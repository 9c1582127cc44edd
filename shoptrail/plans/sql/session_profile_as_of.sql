SELECT session_id, s.user_id, start_time, make_timestamp(epoch_us(loaded_at)) AS loaded_at,
    age, professional, city, sex
FROM all_sessions s
LEFT JOIN user_info u ON s.user_id = u.user_id AND epoch_us(u.loaded_at) <= epoch_us(start_time)
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY u.loaded_at DESC) = 1

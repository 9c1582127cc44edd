SELECT DISTINCT * FROM user_info QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY user_id)

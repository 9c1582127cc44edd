SELECT payload FROM valid_clicks ANTI JOIN extended_blacklist ON user_id = userid

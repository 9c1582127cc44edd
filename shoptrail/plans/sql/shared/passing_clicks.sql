SELECT * FROM valid_clicks ANTI JOIN ad_blacklist ON user_id = userid

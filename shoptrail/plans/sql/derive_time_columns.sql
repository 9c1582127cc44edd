SELECT log_name, user_id, epoch_ms(moment) AS epoch_ms,
    strftime(moment, '%Y-%m-%d %H:%M:%S') AS time_text, strftime(moment, '%Y-%m-%d_%H') AS date_hour
FROM (
    SELECT 'action' AS log_name, user_id, action_time AS moment FROM valid_actions
    UNION ALL SELECT 'ad', user_id, click_time FROM valid_clicks
)

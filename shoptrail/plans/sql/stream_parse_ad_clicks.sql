SELECT message_id, click_time, province, city, user_id, ad_id, click_time IS NOT NULL AS is_valid
FROM ad_click_log LEFT JOIN valid_clicks USING (message_id)

SELECT click_date, user_id, ad_id, count(*) AS click_count FROM valid_clicks GROUP BY ALL

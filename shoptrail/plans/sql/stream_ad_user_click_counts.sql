SELECT click_date, user_id, ad_id, count(*) AS click_count FROM passing_clicks GROUP BY ALL

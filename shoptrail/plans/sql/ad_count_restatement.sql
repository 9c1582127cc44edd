SELECT click_date, ad_id, count(*) AS clicks_before, count(*) - count(userid) AS clicks_after,
    count(DISTINCT userid) AS users_removed
FROM passing_clicks
LEFT JOIN (SELECT DISTINCT userid FROM ad_blacklist_requests) ON user_id = userid
GROUP BY ALL

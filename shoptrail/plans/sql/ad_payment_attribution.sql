WITH payments AS (
    SELECT user_id, action_time, count(*) AS n
    FROM valid_actions
    WHERE pay_category_ids IS NOT NULL
    GROUP BY ALL
), credited AS (
    SELECT user_id, action_time, n, first(ad_id ORDER BY click_time DESC, ad_id) AS ad_id
    FROM payments JOIN passing_clicks USING (user_id)
    WHERE click_time BETWEEN action_time - INTERVAL 24 HOUR AND action_time
    GROUP BY user_id, action_time, n
)
SELECT ad_id, click_count, coalesce(sum(n), 0)::BIGINT AS payments,
    count(DISTINCT user_id) AS buyers
FROM (SELECT ad_id, count(*) AS click_count FROM passing_clicks GROUP BY ad_id)
LEFT JOIN credited USING (ad_id)
GROUP BY ALL

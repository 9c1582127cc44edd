WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY user_id ORDER BY received_at, message_id) AS of_user,
        row_number() OVER (
            PARTITION BY user_id, click_date, ad_id ORDER BY received_at, message_id) AS on_ad,
        count(*) OVER (PARTITION BY user_id) AS total
    FROM passing_clicks
)
SELECT user_id, message_id, click_date, ad_id, of_user AS passed_clicks,
    total - of_user AS refused_clicks
FROM numbered
WHERE on_ad = 30
QUALIFY of_user = min(of_user) OVER (PARTITION BY user_id)

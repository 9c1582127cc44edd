WITH spans AS (
    SELECT user_id, click_time, count(*) OVER (
        PARTITION BY user_id ORDER BY epoch_ms(click_time)
        RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING) AS n
    FROM (SELECT DISTINCT click_time, province, city, user_id, ad_id FROM valid_clicks)
)
SELECT user_id, max(n) AS peak_clicks, first(click_time ORDER BY n DESC, click_time) AS peak_start,
    count(*) AS total_clicks,
    EXISTS (SELECT 1 FROM ad_blacklist WHERE userid = user_id) AS is_blacklisted
FROM spans
GROUP BY user_id
HAVING peak_clicks >= 10

SELECT sex, age_band,
    row_number() OVER (
        PARTITION BY sex, age_band
        ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
    )::INT AS rank_no,
    category_id, click_count, order_count, pay_count
FROM (
    SELECT sex, age // 10 * 10 AS age_band, category_id,
        count(*) FILTER (kind = 'click') AS click_count,
        count(*) FILTER (kind = 'order') AS order_count,
        count(*) FILTER (kind = 'pay') AS pay_count
    FROM category_events JOIN all_sessions USING (session_id) JOIN user_profiles USING (user_id)
    WHERE sex <> '' AND age >= 0
    GROUP BY ALL
)
QUALIFY rank_no <= 10

SELECT event_date,
    row_number() OVER (
        PARTITION BY event_date
        ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
    )::INT AS rank_no,
    category_id, click_count, order_count, pay_count
FROM (
    SELECT action_time::DATE AS event_date, category_id,
        count(*) FILTER (kind = 'click') AS click_count,
        count(*) FILTER (kind = 'order') AS order_count,
        count(*) FILTER (kind = 'pay') AS pay_count
    FROM category_events
    GROUP BY ALL
)
QUALIFY rank_no <= 10

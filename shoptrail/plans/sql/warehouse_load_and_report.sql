WITH deliveries(delivery_no, cut) AS (
    VALUES (1, DATE '2025-03-17'), (2, DATE 'infinity')
), loaded AS (
    SELECT *, min(user_id) OVER (PARTITION BY delivery_no, session_id) AS session_user_id
    FROM deliveries JOIN valid_actions ON action_date < cut
    WHERE action_date BETWEEN '2025-03-04' AND '2025-03-29'
), ages AS (
    SELECT delivery_no, user_id AS session_user_id, arg_max_null(age, loaded_at) AS age
    FROM deliveries JOIN user_info ON make_timestamp(epoch_us(loaded_at))::DATE < cut
    GROUP BY ALL
), chosen AS (
    SELECT * FROM loaded JOIN ages USING (delivery_no, session_user_id) WHERE age BETWEEN 20 AND 50
), counts AS (
    SELECT delivery_no, category_id,
        count(*) FILTER (kind = 'click') AS click_count,
        count(*) FILTER (kind = 'order') AS order_count,
        count(*) FILTER (kind = 'pay') AS pay_count
    FROM (
        SELECT delivery_no, 'click' AS kind, click_category_id AS category_id FROM chosen
        UNION ALL SELECT delivery_no, 'order', unnest(order_category_ids) FROM chosen
        UNION ALL SELECT delivery_no, 'pay', unnest(pay_category_ids) FROM chosen
    )
    WHERE category_id IS NOT NULL
    GROUP BY ALL
)
SELECT delivery_no,
    row_number() OVER (
        PARTITION BY delivery_no
        ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
    )::INT AS rank_no,
    * EXCLUDE (delivery_no)
FROM counts
QUALIFY rank_no <= 10

WITH clicked AS (
    SELECT session_id, category_id, min(action_time) AS clicked_at
    FROM category_events WHERE kind = 'click' GROUP BY ALL
), ordered AS (
    SELECT session_id, category_id, min(action_time) AS ordered_at
    FROM category_events JOIN clicked USING (session_id, category_id)
    WHERE kind = 'order' AND action_time >= clicked_at GROUP BY ALL
), paid AS (
    SELECT session_id, category_id, min(action_time) AS paid_at
    FROM category_events JOIN ordered USING (session_id, category_id)
    WHERE kind = 'pay' AND action_time >= ordered_at GROUP BY ALL
)
SELECT category_id, count(*) AS clicked_sessions, count(ordered_at) AS ordered_sessions,
    count(paid_at) AS paid_sessions, ordered_sessions / clicked_sessions AS order_rate,
    paid_sessions / nullif(ordered_sessions, 0) AS pay_rate
FROM clicked
LEFT JOIN ordered USING (session_id, category_id)
LEFT JOIN paid USING (session_id, category_id)
GROUP BY category_id

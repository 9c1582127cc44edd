WITH clicks AS (
    SELECT category_id, action_time::DATE AS event_date, count(*) AS n
    FROM category_events
    WHERE kind = 'click' AND action_time::DATE BETWEEN '2025-03-03' AND '2025-03-30'
    GROUP BY ALL
), filled AS (
    SELECT category_id, event_date, coalesce(n, 0) AS click_count
    FROM (
        SELECT category_id, DATE '2025-03-03' + unnest(range(28))::INT AS event_date
        FROM (SELECT DISTINCT category_id FROM clicks)
    )
    LEFT JOIN clicks USING (category_id, event_date)
)
SELECT *,
    (sum(click_count) OVER (by_day ROWS 6 PRECEDING))::BIGINT AS clicks_7d,
    click_count - lag(click_count, 7) OVER by_day AS change_7d,
    row_number() OVER (PARTITION BY event_date ORDER BY click_count DESC, category_id)::INT
        AS rank_no
FROM filled
WINDOW by_day AS (PARTITION BY category_id ORDER BY event_date)

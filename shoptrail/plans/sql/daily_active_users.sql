WITH activity AS (
    SELECT user_id, action_time::DATE AS day, count(pay_category_ids) > 0 AS paid,
        min(day) OVER (PARTITION BY user_id) AS first_day
    FROM valid_actions
    WHERE user_id IS NOT NULL
    GROUP BY user_id, day
)
SELECT event_date,
    count(*) FILTER (day = event_date) AS active_users,
    count(*) FILTER (first_day = event_date) AS new_users,
    count(*) FILTER (day = event_date AND paid) AS paying_users,
    count(DISTINCT user_id) AS active_users_7d
FROM (SELECT DISTINCT day AS event_date FROM activity)
JOIN activity ON day BETWEEN event_date - 6 AND event_date
GROUP BY event_date

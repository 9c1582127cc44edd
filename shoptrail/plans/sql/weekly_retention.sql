WITH newcomers AS (
    SELECT *, count(*) OVER (PARTITION BY first_week) AS cohort_size
    FROM (
        SELECT user_id, date_trunc('week', min(action_time))::DATE AS first_week
        FROM valid_actions
        WHERE user_id IS NOT NULL
        GROUP BY user_id
    )
)
SELECT first_week, ((action_time::DATE - first_week) // 7)::INT AS week_no,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) / any_value(cohort_size) AS retention
FROM valid_actions JOIN newcomers USING (user_id)
GROUP BY ALL

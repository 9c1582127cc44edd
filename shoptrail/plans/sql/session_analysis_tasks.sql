WITH hours AS (
    SELECT task_id, start_time::DATE AS day, hour(start_time), count(*) AS n,
        sum(step_length) AS steps
    FROM task_sessions
    GROUP BY ALL
), quotas AS (
    SELECT *, least(n, floor(
        n / (sum(n) OVER (PARTITION BY task_id, day))::DOUBLE
        * (100 // count(DISTINCT day) OVER (PARTITION BY task_id)))) AS quota
    FROM hours
), done AS (
    SELECT task_id, 'done' AS status, coalesce(sum(n), 0)::BIGINT AS session_count,
        coalesce(sum(steps), 0)::BIGINT AS action_count,
        coalesce(sum(quota), 0)::BIGINT AS sample_size
    FROM valid_tasks LEFT JOIN quotas USING (task_id)
    GROUP BY task_id
)
SELECT task_id, coalesce(status, 'rejected') AS status, session_count, action_count, sample_size,
    category_id AS top_category_id
FROM analysis_tasks
LEFT JOIN done USING (task_id)
LEFT JOIN (SELECT * FROM task_categories WHERE rank_no = 1) USING (task_id)

SELECT 'task-1' AS task_id, * FROM cohort_categories WHERE rank_no <= 10

SELECT * FROM task_categories WHERE rank_no <= 10

SELECT * EXCLUDE (rank_no) FROM cohort_categories

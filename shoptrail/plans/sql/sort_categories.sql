SELECT * FROM cohort_categories

SELECT * EXCLUDE (keywords, categories) FROM age_cohort

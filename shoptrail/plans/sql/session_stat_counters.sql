SELECT bucket AS counter, count(session_id) AS sessions
FROM length_buckets
LEFT JOIN age_cohort
    ON metric = 'all' OR if(metric = 'visit_length', visit_length, step_length) BETWEEN low AND high
GROUP BY bucket

SELECT bucket, count(*) AS session_count
FROM age_cohort JOIN length_buckets ON metric = 'step_length' AND step_length BETWEEN low AND high
GROUP BY bucket
